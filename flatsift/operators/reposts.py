"""Deduplicate reposts: offers listed again in the same calendar year, usually under a new id."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    monotonically_increasing_id,
    row_number,
    struct,
    unix_date,
    xxhash64,
    year,
)

from flatsift.distributed.scratch import checkpoint, scratch_table
from flatsift.distributed.sieve import bloom_might_contain
from flatsift.distributed.sliced_window import SlicedWindow
from flatsift.functions.text import null_to_empty
from flatsift.session import get_shuffle_partitions

FINGERPRINT = "calculated"
FINGERPRINT_PARTS = (
    "propertyType",
    "offerType",
    "livingArea",
    "Price",
    "Date",
    "City",
    "District",
    "Region",
    "Title",
)

_HOT_KEY_ROW_THRESHOLD = 10_000


@cache
def fingerprint() -> Column:
    """Build the deduplication key shared by a listing and its reposts. Nulls become ''; other values must match exactly."""
    parts = [year(name) if name == "Date" else col(name) for name in FINGERPRINT_PARTS]
    return concat_ws("-", *[null_to_empty(part.cast("string")) for part in parts])


def with_fingerprint(listings: DataFrame) -> DataFrame:
    return listings.withColumn(FINGERPRINT, fingerprint())


def recency_sort_key() -> Column:
    """Return an (age, Id) struct that sorts the latest listing first, breaking ties by the smallest id."""
    return struct((-unix_date("Date")).alias("age"), col("Id"))


def keep_latest_per_fingerprint(
    listings: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest listing for each combination of fingerprint and `within` columns.

    Spark also applies the `row_number = 1` filter before the shuffle, so even a heavily skewed
    fingerprint shuffles only one row per input partition.
    """
    ranked = listings.withColumn(
        "_position", row_number().over(_latest_first_window(within))
    )
    return ranked.filter(col("_position") == 1).drop("_position")


def deduplicate(listings: DataFrame) -> DataFrame:
    """Add a fingerprint to the eligible listings and keep the latest listing for each fingerprint."""
    return keep_latest_per_fingerprint(with_fingerprint(listings))


def get_superseded_listings(
    listings: DataFrame, hot_offer_rows: int = _HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Return the rows that `keep_latest_per_fingerprint` drops, with their fingerprint and rank `cc` (starting at 2).

    Rows are counted per key first to avoid shuffling listings with no reposts. The largest keys above `hot_offer_rows`
    are ranked in slices to handle skew. Any other key is bounded by that threshold or by one task's share of all rows.
    """
    df = scratch_table(with_fingerprint(listings))
    key_hash = xxhash64(FINGERPRINT)
    duplicate_counts = checkpoint(
        df.groupBy(key_hash.alias("offer")).count().filter(col("count") > 1)
    )
    hot_key_counts = duplicate_counts.filter(col("count") > hot_offer_rows).orderBy(
        desc("count")
    )
    hot_keys = [
        row.offer
        for row in hot_key_counts.take(get_shuffle_partitions(df.sparkSession))
    ]

    non_skewed = df.filter(
        bloom_might_contain(key_hash, duplicate_counts.select("offer"))
        & ~key_hash.isin(hot_keys)
    )
    ranked = non_skewed.withColumn(
        "cc", row_number().over(_latest_first_window()).cast("bigint")
    )
    if hot_keys:
        window = SlicedWindow(keys=[FINGERPRINT], order=["_recency", "_row"])
        sort_columns = {
            "_recency": recency_sort_key(),
            "_row": monotonically_increasing_id(),
        }
        sliced = window.slice(
            df.filter(key_hash.isin(hot_keys)).withColumns(sort_columns)
        )
        ranked = ranked.unionByName(
            window.with_row_number(sliced, "cc").select(*ranked.columns)
        )
    return ranked.filter(col("cc") > 1).select(FINGERPRINT, "cc", *listings.columns)


def _latest_first_window(within: Sequence[str] = ()) -> WindowSpec:
    # Fingerprints share common prefixes. Putting the hash first keeps Spark's 8-byte sort prefix comparison effective.
    return Window.partitionBy(xxhash64(FINGERPRINT), FINGERPRINT, *within).orderBy(
        desc("Date"), "Id"
    )
