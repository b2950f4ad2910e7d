"""Window functions over groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from flatsift.distributed.scratch import checkpoint
from flatsift.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


class SlicedWindow:
    """A skew-tolerant `Window.partitionBy(*keys).orderBy(*order)`, for ascending order and non-null keys.

    `slice` range-partitions large groups into contiguous slices. Each function is then evaluated within a slice,
    and gets any state it needs from other slices through a summary with one row per slice.
    `order` must uniquely identify the rows within a group.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order)
        self._within_slice = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
        self._across_slices = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` and add `SLICE_COLUMN`. Range bounds are sampled, so the result is checkpointed."""
        partitioned = df.repartitionByRange(*self._keys, *self._order)
        return checkpoint(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))

    def with_row_number(self, sliced: DataFrame, name: str) -> DataFrame:
        """Add the 1-based row number within each group, as a bigint."""
        carry = F.sum(count("*")).over(
            self._across_slices.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._combine(
            sliced,
            carry,
            name,
            row_number().over(self._within_slice) + zeroifnull(_CARRY_COLUMN),
        )

    def with_lag(self, sliced: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's `value`, which must never be null."""
        return self._with_neighbour(sliced, name, value, lag, max_by)

    def with_lead(self, sliced: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's `value`, which must never be null."""
        return self._with_neighbour(sliced, name, value, lead, min_by)

    def _with_neighbour(
        self,
        sliced: DataFrame,
        name: str,
        value: Column,
        offset_func: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        carry = offset_func(boundary_agg(value, struct(*self._order))).over(
            self._across_slices
        )
        return self._combine(
            sliced,
            carry,
            name,
            coalesce(offset_func(value).over(self._within_slice), _CARRY_COLUMN),
        )

    def _combine(
        self, sliced: DataFrame, carry: Column, name: str, result: Column
    ) -> DataFrame:
        slice_keys = [*self._keys, SLICE_COLUMN]
        # Only groups that span a slice boundary have a carry value, so the summary has at most one row per boundary.
        summary = (
            sliced.groupBy(*slice_keys)
            .agg(carry.alias(_CARRY_COLUMN))
            .filter(col(_CARRY_COLUMN).isNotNull())
        )
        partitioned = sliced.repartitionById(
            get_shuffle_partitions(sliced.sparkSession), SLICE_COLUMN
        )
        return (
            partitioned.join(broadcast(summary), slice_keys, "left")
            .withColumn(name, result)
            .drop(_CARRY_COLUMN)
        )
