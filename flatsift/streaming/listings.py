"""Incrementally maintain tables from the raw listings stream.

Each `sync_` function takes the stream and the `Cleaning` plan to apply. Results do not depend
on micro-batch boundaries, arrival order or restarts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lag,
    struct,
    trunc,
    try_sum,
    when,
)
from pyspark.sql.types import StructType

from flatsift import schemas
from flatsift.distributed.lookup import SkewAwareLookup
from flatsift.distributed.scratch import checkpoint
from flatsift.operators.reposts import (
    FINGERPRINT,
    FINGERPRINT_PARTS,
    deduplicate,
    recency_sort_key,
    with_fingerprint,
)
from flatsift.plans.cleaning import Cleaning
from flatsift.sources.tables import (
    BY_POSTING_YEAR,
    MAIN_TABLE,
    Table,
    partition_by_year,
)
from flatsift.streaming.running import (
    run_foreach_batch,
    get_eligible_stream,
    deduplicate_stream,
    write_eligible_listings,
)

STREAMED_BASE_TABLE = "streamed_base_table"
OFFER_LEADERS_TABLE = "offer_leaders"
WEEKLY_SUPPLY_TABLE = "weekly_supply"
REPOST_SESSIONS_TABLE = "repost_sessions"

# `_monthly_spans` relies on dates in the same calendar month never being further apart than this.
_SESSION_GAP_DAYS = 30


def sync_base_listings(
    raw_listings: DataFrame, cleaning: Cleaning, target: str | None
) -> Table:
    """Append each eligible listing exactly once, with typed columns and an assigned region."""
    table = Table(cleaning.spark, target, STREAMED_BASE_TABLE)
    return write_eligible_listings(raw_listings, cleaning, table, schemas.BASE_COLUMNS)


def sync_clean_listings(
    raw_listings: DataFrame, cleaning: Cleaning, target: str | None
) -> Table:
    """Incrementally update `main_table` to match a full cleaning run over all input so far.

    The narrow `offer_leaders` table logs every listing that was ever the latest for its offer. It includes
    listings rejected by downstream rules, since they still supersede older reposts.
    """
    main_table = Table(cleaning.spark, target, MAIN_TABLE)
    history_table = Table(cleaning.spark, main_table.target, OFFER_LEADERS_TABLE)
    if main_table.exists() and not history_table.exists():
        raise ValueError(
            f"{main_table.path} was not built by this stream; give the stream a target of its own"
        )
    history_table.create_if_absent(
        StructType.fromDDL(f"{FINGERPRINT} string, Date date, Id string"),
        BY_POSTING_YEAR,
    )
    main_table.create_if_absent(schemas.CLEAN_LISTINGS, BY_POSTING_YEAR)

    def merge_batch(batch: DataFrame) -> None:
        candidates = checkpoint(deduplicate(cleaning.select_eligible(batch)))
        years = history_table.years_of(candidates)
        batch_fingerprints = SkewAwareLookup(
            candidates.select(FINGERPRINT), is_stored=True
        )
        matching_history = batch_fingerprints.join_to(
            history_table.read_years(years), [FINGERPRINT], "left_semi"
        )
        previous_latest = matching_history.groupBy(FINGERPRINT).agg(
            F.min(recency_sort_key()).alias("rival")
        )
        joined = candidates.join(previous_latest, FINGERPRINT, "left")
        new_latest = checkpoint(
            joined.filter(col("rival").isNull() | (recency_sort_key() < col("rival")))
        )
        # Write the history last so that, if the job fails between writes, the replayed batch selects the same rows.
        delete_keys = new_latest.select(explode(array("Id", "rival.Id")).alias("Id"))
        main_table.merge(
            delete=delete_keys, insert=cleaning.finish(new_latest), within=years
        )
        history_table.append(new_latest)

    return run_foreach_batch(raw_listings, main_table, merge_batch)


def sync_weekly_supply(
    raw_listings: DataFrame, cleaning: Cleaning, target: str | None
) -> Table:
    """Upsert counts and price aggregates of eligible listings by week (starting Monday), region and offer type."""
    table = Table(cleaning.spark, target, WEEKLY_SUPPLY_TABLE)
    keys = ["week_start", "Region", "offerType"]
    listings = get_eligible_stream(
        raw_listings, cleaning, table, ["Id", "Date", "Region", "offerType", "Price"]
    )
    weekly_supply = (
        deduplicate_stream(listings, "Id")
        .withColumn("week_start", trunc("Date", "week"))
        .groupBy(*keys)
        .agg(
            count("*").alias("listings"),
            try_sum("Price").alias("price_sum"),
            F.min("Price").alias("min_price"),
            F.max("Price").alias("max_price"),
        )
    )
    table.create_if_absent(weekly_supply.schema, partition_by_year("week_start"))
    return run_foreach_batch(
        weekly_supply, table, lambda batch: table.upsert(batch, keys)
    )


def sync_repost_sessions(
    raw_listings: DataFrame, cleaning: Cleaning, target: str | None
) -> Table:
    """Upsert each offer's sessions, where consecutive listings in a session are at most 30 days apart.

    Spark's `session_window` requires a watermark and would drop late rows that could merge two sessions.
    Instead, the state holds one date range per month of the offer's year: twelve regardless of the repost count.
    """
    table = Table(cleaning.spark, target, REPOST_SESSIONS_TABLE)
    eligible = get_eligible_stream(
        raw_listings, cleaning, table, ["Id", *FINGERPRINT_PARTS]
    )
    listings = with_fingerprint(eligible).select("Id", "Date", FINGERPRINT)
    offers = (
        deduplicate_stream(listings, "Id")
        .groupBy(FINGERPRINT)
        .agg(_monthly_spans().alias("spans"))
    )
    schema = offers.select(FINGERPRINT, inline("spans")).schema
    table.create_if_absent(schema, partition_by_year("first_date"))
    return run_foreach_batch(
        offers, table, lambda batch: table.upsert(_sessionize(batch), [FINGERPRINT])
    )


def _monthly_spans() -> Column:
    monthly_dates = [
        when(F.month("Date") == month, col("Date")) for month in range(1, 13)
    ]
    spans = [
        struct(
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            count(date).alias("listings"),
        )
        for date in monthly_dates
    ]
    return array(*spans)


def _sessionize(offers: DataFrame) -> DataFrame:
    offer_window = Window.partitionBy(FINGERPRINT).orderBy("first_date")
    gap_days = datediff("first_date", lag("last_date").over(offer_window))
    return (
        offers.select(FINGERPRINT, inline("spans"))
        .filter(col("listings") > 0)
        .withColumn(
            "session", count_if(gap_days > _SESSION_GAP_DAYS).over(offer_window)
        )
        .groupBy(FINGERPRINT, "session")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("listings").alias("listings"),
        )
        .drop("session")
    )
