"""Profiling and data quality reports on the raw input."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    length,
    lit,
    lower,
    struct,
    trim,
    trunc,
    when,
    year,
    zeroifnull,
)

from flatsift.distributed.scratch import checkpoint
from flatsift.functions.text import null_to_empty
from flatsift.operators.eligibility import is_recent
from flatsift.operators.reposts import fingerprint
from flatsift.operators.standardize import standardize
from flatsift.plans.cleaning import Cleaning
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.delivery import read_input
from flatsift.sources.tables import Table

OFFER_SKETCHES_TABLE = "offer_sketches"
# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw listing column: null, blank and distinct counts, maximum length and most frequent value."""
    return profile_text_columns(read_input(spark, folder, "raw_listings"))


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute exact column profiles for an all-string DataFrame from a single value-frequency aggregation."""
    value, row_count = col("value"), col("rows")
    unpivoted = df.unpivot([], df.columns, "column_name", "value").withColumn(
        "rows", lit(1)
    )
    # Add a zero-count placeholder row per column so that empty input still produces a profile.
    column_names = explode(lit(df.columns)).alias("column_name")
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        column_names, lit(None), lit(0)
    )
    frequencies = (
        unpivoted.union(placeholders)
        .groupBy("column_name", "value")
        .agg(F.sum(row_count).alias("rows"))
    )

    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("rarity"), value))
    )
    return frequencies.groupBy("column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count)).alias("null_rows"),
        F.sum(when(trim(value) == "", row_count).otherwise(0)).alias("blank_rows"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        zeroifnull(-most_frequent["rarity"]).alias("top_rows"),
    )


def portal_scrape_gaps(
    spark: SparkSession,
    folder: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    min_days: int = 3
) -> DataFrame:
    """Find gaps of at least `min_days` with no listings from a portal. These distort supply and price series."""
    listings = standardize(read_input(spark, folder, "raw_listings"))
    active_days = (
        listings.select("Source", "Date")
        .distinct()
        .filter(is_recent(settings) & (col("Source") != ""))
    )
    previous_day = lag("Date").over(Window.partitionBy("Source").orderBy("Date"))
    gaps = active_days.select(
        "Source",
        date_add(previous_day, 1).alias("gap_start"),
        date_sub("Date", 1).alias("gap_end"),
        (datediff("Date", previous_day) - 1).alias("gap_days"),
    )
    return gaps.filter(col("gap_days") >= min_days)


def approx_frequent_addresses(
    spark: SparkSession, folder: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find addresses that occur in at least `min_share` of the raw rows, e.g. bare city names or bot listings.

    A fixed-size frequency sketch yields a superset of candidates, and a second pass counts only those.
    The long tail of rare addresses is never shuffled.
    """
    address = col("address")
    raw = read_input(spark, folder, "raw_listings")
    addresses = raw.filter(trim("data_address") != "").select(
        lower(trim("data_address")).alias("address")
    )
    candidates = checkpoint(addresses.freqItems(["address"], min_share / 2)).toDF(
        "addresses"
    )
    # Safe to broadcast: the sketch holds at most 2 / min_share addresses.
    candidates = broadcast(candidates.select(explode("addresses").alias("nominee")))
    counts = checkpoint(
        addresses.join(candidates, address == col("nominee"), "left")
        .groupBy("nominee")
        .count()
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.filter(
        col("nominee").isNotNull() & (col("count") >= round(min_share * total, 6))
    )
    return frequent.toDF("address", "estimated_rows")


def approx_distinct_offers(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct offers per year, for each portal and across all portals.

    One HyperLogLog sketch of the fingerprints per portal and month is stored in `offer_sketches`. Sketches
    merge without double counting, so other periods or sets of portals can be rolled up without a new scan.
    """
    by_portal_month = Cleaning(spark, folder, settings).base.groupBy(
        null_to_empty("Source").alias("Source"), trunc("Date", "month").alias("month")
    )
    sketches = by_portal_month.agg(
        count("*").alias("row_count"),
        hll_sketch_agg(fingerprint(), _SKETCH_PRECISION).alias("sketch"),
    )
    stored = (
        Table(spark, target, OFFER_SKETCHES_TABLE)
        .replace(sketches)
        .read()
        .withColumn("year", year("month"))
    )
    merged = stored.groupingSets([["year", "Source"], ["year"]], "year", "Source").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("offers"),
    )
    scope = when(col("Source").isNull(), "all").otherwise("portal")
    return merged.select(
        scope.alias("scope"),
        "year",
        null_to_empty("Source").alias("Source"),
        "row_count",
        "offers",
    )
