"""Maintain tables from the change feed of edits and withdrawals, handling out-of-order and duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    datediff,
    explode,
    lit,
    pmod,
    struct,
    year,
)

from flatsift import files
from flatsift.functions.dates import utc_date
from flatsift.operators.changes import DELETE, to_price_events
from flatsift.plans.cleaning import Cleaning
from flatsift.sources.tables import BY_POSTING_YEAR, Table
from flatsift.streaming.running import (
    run_append_stream,
    run_foreach_batch,
    get_eligible_stream,
    deduplicate_stream,
)

LISTING_STATES_TABLE = "listing_states"
QUICK_WITHDRAWALS_TABLE = "quick_withdrawals"
WITHDRAWAL_SALTS = 4

_QUICK_WITHDRAWAL_DAYS = 30


def sync_listing_states(change_feed: DataFrame, target: str | None) -> Table:
    """Upsert each listing's status and price from its latest change by event time.

    A late-arriving edit therefore never reactivates a withdrawn listing. Each listing stays in the year partition
    of its first-arriving change, so a micro-batch scans only those partitions.
    """
    latest_change = F.max(struct("changed_at", "change_id", "withdrawn", "price"))
    # The batch timestamp is checkpointed, so a replay derives the same year partition.
    events = deduplicate_stream(to_price_events(change_feed), "change_id").withColumn(
        "arrived_at", current_timestamp()
    )
    states = events.groupBy("id").agg(
        count("*").alias("changes"),
        latest_change["changed_at"].alias("last_changed_at"),
        (~latest_change["withdrawn"]).alias("active"),
        latest_change["price"].alias("current_price"),
        F.max("price").alias("highest_price"),
        year(utc_date(F.min(struct("arrived_at", "changed_at"))["changed_at"])).alias(
            "year"
        ),
    )
    table = Table(change_feed.sparkSession, target, LISTING_STATES_TABLE)
    table.create_if_absent(states.schema, {**BY_POSTING_YEAR, "year": "year"})
    return run_foreach_batch(states, table, lambda batch: table.upsert(batch, ["id"]))


def sync_quick_withdrawals(
    raw_listings: DataFrame,
    change_feed: DataFrame,
    cleaning: Cleaning,
    target: str | None,
    salts: int = WITHDRAWAL_SALTS,
) -> Table:
    """Append withdrawals made within 30 days of an eligible listing's posting date, regardless of arrival order.

    The join is salted by change ID so a listing with many withdrawals does not skew one state partition.
    Each listing is replicated in state once per salt, so the first run for a target fixes the number of `salts`.
    """
    table = Table(cleaning.spark, target, QUICK_WITHDRAWALS_TABLE)
    salts = _resolve_salt_count(table, salts)
    eligible = get_eligible_stream(
        raw_listings, cleaning, table, ["Id", "Date", "Region", "offerType", "Price"]
    )
    listings = deduplicate_stream(eligible, "Id").withColumn(
        "salt", explode(lit(list(range(salts))))
    )
    deletes = change_feed.filter(col("op") == DELETE).select(
        "change_id",
        col("id").alias("Id"),
        utc_date(col("changed_at")).alias("withdrawn_on"),
    )
    withdrawals = deduplicate_stream(deletes, "change_id").withColumn(
        "salt", pmod(F.hash("change_id"), lit(salts))
    )
    matches = withdrawals.join(listings, ["Id", "salt"]).select(
        "change_id",
        "Id",
        "Region",
        "offerType",
        "Price",
        datediff("withdrawn_on", "Date").alias("days_listed"),
    )
    quick_withdrawals = matches.filter(
        col("days_listed").between(0, _QUICK_WITHDRAWAL_DAYS)
    )
    return run_append_stream(quick_withdrawals, table)


def _resolve_salt_count(table: Table, salts: int) -> int:
    """Return the checkpointed state's salt count, saving `salts` on the first run. Changing it would lose matches."""
    path = f"{table.target}/progress/{table.name}.json"
    if not files.exists(table.spark, path):
        files.write_json(table.spark, path, {"salts": salts})
    return files.read_json(table.spark, path)["salts"]
