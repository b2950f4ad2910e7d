"""Overlapping range partitions, for reading neighbouring rows without moving a whole table or hot group to one task."""

import json
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    dense_rank,
    from_json,
    inline,
    lit,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from flatsift.session import get_shuffle_partitions

RANGE = "key_range"
IS_GUEST = "is_guest"
LAP = "lap"


def partition_with_overlap(
    df: DataFrame, keys: Sequence[str], reach: int, circular: bool = False
) -> DataFrame:
    """Range-partition `df` by `keys` with overlap, one range per task, in a single shuffle.

    `RANGE` is the range id. Each range also gets copies, flagged `IS_GUEST`, of the rows for the `reach` keys on either
    side, so a row's neighbours do not depend on the partition boundaries. If `circular`, the first key's rows are also
    copied to the last range, with `LAP` set to 1 instead of 0. Computing the boundaries reads only the key columns.
    """
    key = struct(*keys)
    key_array_type = ArrayType(df.select(*keys).schema)
    leading_keys = _first_keys_of_ranges(df.select(key.alias("key")), 2 * reach)
    # Each boundary lies in the middle of a run of consecutive keys, so the overlapping keys on both sides are known.
    overlaps = [
        range_keys for range_keys in leading_keys[1:] if len(range_keys) == 2 * reach
    ]

    def to_key_array(key_values: list[dict]) -> Column:
        return from_json(lit(json.dumps(key_values)), key_array_type)

    def count_bounds_below(position: int, inclusive: bool) -> Column:
        """Count, by binary search, the overlaps whose key at `position` is below the row's (or equal, if `inclusive`)."""
        sorted_bounds = to_key_array([overlap[position] for overlap in overlaps])

        def advance(count: Column, step: Column) -> Column:
            bound = try_element_at(sorted_bounds, count + step)
            return when(
                bound <= key if inclusive else bound < key, count + step
            ).otherwise(count)

        steps = array(
            *[lit(1 << bit) for bit in range(len(overlaps).bit_length(), -1, -1)]
        )
        return aggregate(steps, lit(0), advance)

    def build_assignment(range_id: Column, is_overlap: Column, lap: int) -> Column:
        return struct(
            range_id.alias(RANGE), is_overlap.alias(IS_GUEST), lit(lap).alias(LAP)
        )

    primary_range = count_bounds_below(reach, inclusive=True)
    target_ranges = sequence(
        count_bounds_below(-1, inclusive=False), count_bounds_below(0, inclusive=True)
    )
    assignments = transform(
        target_ranges,
        lambda range_id: build_assignment(range_id, range_id != primary_range, lap=0),
    )
    if circular and leading_keys:
        wraparound = array(build_assignment(lit(len(overlaps)), lit(True), lap=1))
        assignments = when(
            key == to_key_array(leading_keys[0])[0], concat(assignments, wraparound)
        ).otherwise(assignments)
    return df.select("*", inline(assignments)).repartitionById(len(overlaps) + 1, RANGE)


def _first_keys_of_ranges(keys_df: DataFrame, n_keys: int) -> list[list[dict]]:
    """Collect the `n_keys` smallest distinct keys of each roughly equal-sized range: a few rows per shuffle partition."""
    partitioned_df = keys_df.repartitionByRange(
        get_shuffle_partitions(keys_df.sparkSession), "key"
    )
    rank = dense_rank().over(Window.partitionBy(RANGE).orderBy("key"))
    ranked_df = partitioned_df.withColumn(RANGE, spark_partition_id()).select(
        RANGE, rank.alias("place"), "key"
    )
    rows = (
        ranked_df.filter(col("place") <= n_keys)
        .select(RANGE, "place", to_json("key"))
        .distinct()
        .collect()
    )
    return [
        [json.loads(row[2]) for row in group]
        for _, group in groupby(sorted(rows), lambda row: row[RANGE])
    ]
