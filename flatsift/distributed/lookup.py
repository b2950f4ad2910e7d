"""Lookup joins for DataFrames with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from flatsift.distributed.scratch import checkpoint
from flatsift.session import get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.flatsift.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_FIELD_OVERHEAD_BYTES = 8
# Assumed ratio of in-memory size to compressed file size for a table of keys.
_DECOMPRESSION_FACTOR = 16
_MAX_TASKS_PER_HOT_KEY = 500
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8


class SkewAwareLookup:
    """A lookup table with a few rows per key, for joining to DataFrames with skewed keys.

    The table is materialised once and its size measured. If it is within the broadcast limit, it is broadcast
    and the other side is not shuffled. Otherwise hot keys are salted across many tasks, and only the lookup
    rows for those keys are replicated.
    """

    def __init__(self, table: DataFrame, is_stored: bool = False):
        """Set `is_stored` to skip checkpointing when `table` only reads an existing checkpoint."""
        self.table = table if is_stored else checkpoint(table)
        row_bytes = octet_length(struct("*").cast("string")) + _FIELD_OVERHEAD_BYTES * (
            1 + len(table.columns)
        )
        size_bytes = self.table.agg(F.sum(row_bytes)).collect()[0][0] or 0
        self.is_empty = size_bytes == 0
        self.fits_broadcast = size_bytes <= _broadcast_limit(table)

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        names: Sequence[str] = (),
    ) -> DataFrame:
        """Join `rows` to the lookup table on `keys`, using an inner or any left join.

        `names` renames the table's columns. Filter `rows` first: Spark does not push filters below the salt column.
        """
        return self._join(
            rows, self.table.toDF(*names) if names else self.table, keys, how
        )

    def flag(self, rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """Add the column `name`: true if the row has a match, else null. `keys` must be unique in the lookup table."""
        return self._join(
            rows, self.table.select(*keys, lit(True).alias(name)), keys, "left"
        )

    def _join(
        self, rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        if self.fits_broadcast:
            return rows.join(broadcast(table), list(keys), how)
        return _salted_join(rows, table, keys, how)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `table` through a single-use `SkewAwareLookup`."""
    return SkewAwareLookup(table).join_to(rows, keys, how)


def is_small_on_disk(table: DataFrame) -> bool:
    """Return whether `table` can be broadcast, based on file size alone. Does not trigger a Spark job."""
    return (
        _DECOMPRESSION_FACTOR
        * table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _broadcast_limit(table)
    )


def _broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    num_tasks = min(get_shuffle_partitions(rows.sparkSession), _MAX_TASKS_PER_HOT_KEY)
    num_salts = num_tasks * _SALTS_PER_TASK
    # Cast to string so that equal keys get the same hash even if one side uses a wider integer type.
    key_hash = xxhash64(*[col(key).cast("string") for key in keys])
    # A key is hot if it would fill half a task. freqItems finds every such key and returns at most 2 * num_tasks.
    hot_hashes = (
        rows.select(key_hash.alias("key_hash"))
        .freqItems(["key_hash"], 0.5 / num_tasks)
        .first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    # Salting by input partition id spreads even identical rows, and is deterministic across task retries.
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    # Force a sort-merge join, or the planner may underestimate and broadcast a table measured as too large.
    replicated = table.withColumn("_salt", all_salts).hint("merge")
    return (
        rows.withColumn("_salt", salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )
