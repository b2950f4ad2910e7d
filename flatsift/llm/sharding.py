"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions.

A row's shard depends only on its key and the number of shards. Scaling from n to n + 1 shards moves 1 / (n + 1) of
the rows, all into the new shard, and there is no hash ring or lookup table to maintain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count,
    floor,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    zeroifnull,
)

from flatsift.llm.batches import hash_key_column, temp_column_name
from flatsift.session import get_shuffle_partitions

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_BITS = (1 << 32) - 1
# A key averages ln(n) jumps, 22 at the largest n. The probability that any 64-bit key exceeds this cap is below 1e-30.
_MAX_JUMPS = 128
_BLOCKS_PER_TASK = 16


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the shard (0 to `n_shards - 1`) for the 64-bit `key`, matching the published algorithm bit for bit."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError("n_shards must be a positive 32-bit number")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state["high"], state["low"])
        jump_factor = lit(float(1 << 31)) / (shiftright(high, 1) + 1)
        next_state = make_state(
            high, low, state["target"], floor((state["target"] + 1) * jump_factor)
        )
        return when(state["target"] < n_shards, next_state).otherwise(state)

    zero = lit(0).cast("long")
    initial_state = make_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_BITS), zero, zero
    )
    return aggregate(
        array_repeat(zero, min(n_shards, _MAX_JUMPS)), initial_state, jump
    )["shard"].cast("int")


def shard_of(key: str, n_shards: int) -> Column:
    """Return the shard for the column `key`, which may be of any type. All null keys map to the same shard."""
    return jump_hash(hash_key_column(key), n_shards)


def with_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", row_id: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard`, derived from `key`, and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of `row_id`, giving each shard a deterministic pseudorandom order. Rows with duplicate
    or null `row_id` values get consecutive slots. Other columns have no effect, and empty input yields empty output.

    To handle key skew, no single task numbers an entire shard. The leading hash bits split each shard into blocks,
    which are numbered independently and offset by the cumulative row count of the preceding blocks.
    """
    shard_col, hash_col, block_col, offset_col = (temp_column_name() for _ in range(4))
    block_bits = max(
        1,
        (
            _BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession) // n_shards
        ).bit_length(),
    )
    # Make the shard non-nullable so Spark does not recompute it in a null filter on the join input.
    sharded_df = df.withColumns(
        {
            shard_col: zeroifnull(shard_of(key, n_shards)),
            hash_col: hash_key_column(row_id, seed=1),
        }
    )
    sharded_df = sharded_df.withColumn(block_col, shiftright(hash_col, 64 - block_bits))

    preceding_blocks = (
        Window.partitionBy(shard_col)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = sharded_df.groupBy(shard_col, block_col).agg(
        zeroifnull(F.sum(count("*")).over(preceding_blocks)).alias(offset_col)
    )
    block_row_number = row_number().over(
        Window.partitionBy(shard_col, block_col).orderBy(hash_col, row_id)
    )
    output_cols = {
        "shard": col(shard_col),
        "slot": col(offset_col) + block_row_number - 1,
    }
    return (
        sharded_df.join(offsets_df, [shard_col, block_col])
        .withColumns(output_cols)
        .drop(shard_col, hash_col, block_col, offset_col)
    )


def write_shards(
    df: DataFrame, path: str, n_shards: int, key: str = "doc_id", row_id: str = "doc_id"
) -> None:
    """Apply `with_shards` to `df` and write Parquet partitioned by shard to `path`, which must not exist."""
    sharded_df = with_shards(df, n_shards, key, row_id)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute `x * _MULTIPLIER + 1` modulo 2**64 on the 32-bit halves of x, since Spark raises on overflow.

    The multiplier's low half is treated as signed, which keeps every partial product within 63 bits.
    """
    multiplier_high = (_MULTIPLIER + (1 << 31)) >> 32
    multiplier_low = _MULTIPLIER - (multiplier_high << 32)
    result_low = low * multiplier_low + 1
    result_high = (
        (high * multiplier_low).bitwiseAND(_LOW_32_BITS)
        + low * multiplier_high
        + shiftright(result_low, 32)
    )
    return result_high.bitwiseAND(_LOW_32_BITS), result_low.bitwiseAND(_LOW_32_BITS)
