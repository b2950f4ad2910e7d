"""The change feed: edits and withdrawals that arrive late, out of order and sometimes twice."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number, when

from flatsift.distributed.lookup import lookup_join
from flatsift.operators.standardize import parse_raw_price
from flatsift.schemas import RAW_COLUMNS

UPSERT = "upsert"
DELETE = "delete"


def filter_valid_changes(feed: DataFrame) -> DataFrame:
    """The edits and withdrawals in `feed`, without its other messages."""
    return feed.filter(col("op").isin(UPSERT, DELETE))


def to_price_events(feed: DataFrame) -> DataFrame:
    """Each change as whether it leaves the listing `withdrawn`, and its `price` if it has a readable one."""
    withdrawn = col("op") == DELETE
    price = when(~withdrawn, parse_raw_price()).alias("price")
    return filter_valid_changes(feed).select(
        "id", "changed_at", "change_id", withdrawn.alias("withdrawn"), price
    )


def get_upserted_rows(changes: DataFrame) -> DataFrame:
    """The raw listing that each edit carries."""
    return changes.filter(col("op") == UPSERT).select(*RAW_COLUMNS)


def get_changed_ids(feed: DataFrame) -> DataFrame:
    return filter_valid_changes(feed).select("id").distinct()


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """The deciding change of each listing. Older ones are already discarded before the shuffle."""
    newest_first = Window.partitionBy("id").orderBy(
        desc("changed_at"), desc("change_id")
    )
    numbered = filter_valid_changes(feed).withColumn(
        "_position", row_number().over(newest_first)
    )
    return numbered.filter(col("_position") == 1).drop("_position")


def apply_changes(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """The raw listings as they stand after `feed`. Repeated rows of unchanged listings stay repeated."""
    untouched = lookup_join(raw, get_changed_ids(feed), ["id"], "left_anti")
    return untouched.unionByName(get_upserted_rows(get_latest_changes(feed)))


def get_all_versions(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """The changes, and each raw row as an edit without `changed_at` and `change_id`, which any change outranks."""
    return filter_valid_changes(feed).unionByName(
        raw.withColumn("op", lit(UPSERT)), allowMissingColumns=True
    )
