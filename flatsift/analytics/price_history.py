"""Listing price history, price cuts and time on market, derived from the change feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    lit,
    product,
    struct,
    try_subtract,
    when,
)

from flatsift.distributed.medians import summarize
from flatsift.distributed.scratch import checkpoint
from flatsift.distributed.sliced_window import SlicedWindow
from flatsift.functions.dates import utc_date
from flatsift.operators.changes import UPSERT, to_price_events
from flatsift.operators.economy import normalize_currency_code
from flatsift.operators.eligibility import price_floor
from flatsift.operators.standardize import standardize, with_year
from flatsift.plans.cleaning import Cleaning
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.delivery import read_input

# A real cut may go below the cleaning price floor. Only prices under this fraction of it are "on request" placeholders.
_PLACEHOLDER_PRICE_RATIO = 0.25


def listing_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each listing's asking price and withdrawal status, for price cut analysis."""
    return build_price_periods(read_input(spark, folder, "listing_changes"))


def build_price_periods(change_feed: DataFrame) -> DataFrame:
    """Collapse each listing's consecutive changes with the same status and price into versioned periods."""
    window = SlicedWindow(keys=["id"], order=["changed_at", "change_id"])
    state = struct("withdrawn", "price")
    changes = window.with_lag(
        window.slice(to_price_events(change_feed).distinct()), "previous", state
    )
    period_starts = checkpoint(changes.filter(~state.eqNullSafe(col("previous"))))
    periods = window.with_lead(
        window.with_row_number(period_starts, "version"), "valid_to", col("changed_at")
    )
    return periods.select(
        "id",
        col("version").cast("int"),
        col("changed_at").alias("valid_from"),
        "valid_to",
        "withdrawn",
        "price",
        try_subtract("price", "previous.price").alias("price_change"),
    )


def price_cut_summary(
    spark: SparkSession, folder: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of cleaned listings later offered below their initial price, and their median largest cut.

    Grouped by region, offer type and posting year. Rising cuts signal a cooling market before initial prices do. Edits
    count if made on or after the posting date, with the same offer type and currency and a non-placeholder price.
    """
    group_keys = ["Region", "offerType", "year"]
    join_keys = ["Id", "offerType", "Currency"]
    upserts = read_input(spark, folder, "listing_changes").filter(col("op") == UPSERT)
    edits = standardize(upserts, carried=["changed_at"]).withColumn(
        "Currency", normalize_currency_code("Currency")
    )
    has_valid_price = col("Price") >= _PLACEHOLDER_PRICE_RATIO * price_floor(settings)
    by_day = edits.filter(has_valid_price).groupBy(
        *join_keys, utc_date(col("changed_at")).alias("day")
    )
    # Limit the history to one price per calendar day, however often a listing is edited.
    daily_prices = by_day.agg(F.min("Price").alias("asked")).groupBy(*join_keys)
    histories = daily_prices.agg(collect_list(struct("day", "asked")).alias("history"))

    cleaned = with_year(Cleaning(spark, folder, settings).cleaned).withColumn(
        "Currency", normalize_currency_code("Currency")
    )
    min_price = array_min(
        F.filter("history", lambda edit: edit["day"] >= col("Date"))["asked"]
    )
    listings = cleaned.join(histories, join_keys, "left").withColumn(
        "lowest", min_price
    )
    cut_ratio = when(col("lowest") < col("Price"), 1 - col("lowest") / col("Price"))
    return summarize(
        listings, group_keys, was_cut=cut_ratio.isNotNull(), cut=cut_ratio
    ).select(
        *group_keys,
        col("was_cut.count").alias("listings"),
        col("was_cut.mean").alias("cut_share"),
        col("cut.median").alias("median_cut"),
    )


def time_on_market(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    horizons: Sequence[int] = (30, 90, 180),
) -> DataFrame:
    """Estimate the share of cleaned listings still active after each of `horizons` days, per region and offer type.

    Shares are Kaplan-Meier estimates, so listings still active at the end of the feed are right-censored.
    Withdrawals before the posting date are ignored, and listings posted after the feed ends are excluded.
    """
    keys = ["Region", "offerType"]
    days = col("days")
    withdrawn = col("withdrawn")
    events = to_price_events(read_input(spark, folder, "listing_changes")).withColumn(
        "day", utc_date(col("changed_at"))
    )
    feed_end = lit(events.agg(F.max("day")).first()[0]).cast("date")
    withdrawals = (
        events.filter(withdrawn)
        .groupBy(col("id").alias("Id"))
        .agg(collect_set("day").alias("days"))
    )
    survival_table = (
        Cleaning(spark, folder, settings)
        .cleaned.join(withdrawals, "Id", "left")
        .withColumn(
            "withdrawn_on", array_min(F.filter("days", lambda day: day >= col("Date")))
        )
        .groupBy(
            *keys, datediff(coalesce("withdrawn_on", feed_end), "Date").alias("days")
        )
        .agg(count("*").alias("listings"), count("withdrawn_on").alias("withdrawn"))
        .filter(days >= 0)
        .withColumn(
            "at_risk",
            F.sum("listings").over(Window.partitionBy(*keys).orderBy(days.desc())),
        )
    )

    def estimate_survival(horizon: int) -> Column:
        return product(
            when(days <= horizon, 1 - withdrawn / col("at_risk")).otherwise(1.0)
        )

    return survival_table.groupBy(*keys).agg(
        F.sum("listings").alias("listings"),
        F.sum(withdrawn).alias("withdrawn"),
        *[
            estimate_survival(horizon).alias(f"listed_after_{horizon}")
            for horizon in horizons
        ],
    )
