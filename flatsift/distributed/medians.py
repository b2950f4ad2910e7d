"""Exact medians and ranks per group, without collecting a group's values in a single task.

Spark's built-in `median` and `rank` shuffle an entire group to one task. This module builds a histogram first,
uses the counts of narrow value bands to find each band's offset in its group, and sorts only within bands.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    floor,
    inline,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from flatsift.distributed.scratch import checkpoint

# Bands are about 0.4% wide, so the full 64-bit range needs roughly 22,000 of them.
_BANDS_PER_LOG_UNIT = 256


def summarize(
    df: DataFrame, keys: Sequence[str], weight: str | None = None, **measures: Column
) -> DataFrame:
    """Return one row per group, with `keys` and a struct (count, mean, median) for each measure.

    Null values are skipped. A measure without values in a group is a null struct, and a group without
    any values is omitted. Null keys are grouped like any other key. If `df` is pre-aggregated,
    `weight` names the column holding the number of original rows that each row represents.
    """
    measure_structs = [
        struct(lit(name).alias("measure"), value.cast("double").alias("value"))
        for name, value in measures.items()
    ]
    row_weight = (col(weight) if weight else lit(1)).alias("rows")
    unpivoted = df.select(*keys, row_weight, inline(array(*measure_structs))).filter(
        col("value").isNotNull()
    )
    histogram = _histogram(unpivoted, [*keys, "measure"])
    median_rows = _rank_within_bands(
        histogram, _rank_bands(histogram).filter(_contains_median())
    ).filter(_contains_median())

    def aggregate_measure(name: str) -> Column:
        def measure_column(column: str) -> Column:
            return when(col("measure") == name, col(column))

        count = F.max(measure_column("count"))
        mean = F.max(measure_column("mean"))
        median = avg(measure_column("value"))
        return when(
            count > 0,
            struct(count.alias("count"), mean.alias("mean"), median.alias("median")),
        )

    grouped = median_rows.select("group.*", "count", "mean", "value").groupBy(*keys)
    return grouped.agg(*[aggregate_measure(name).alias(name) for name in measures])


def rank_values(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with its `rows_below` and the group's `count`."""
    observations = df.select(
        *keys, lit(1).alias("rows"), col(value_column).alias("value")
    )
    histogram = _histogram(observations.filter(col("value").isNotNull()), keys)
    ranked = _rank_within_bands(histogram, _rank_bands(histogram))
    return ranked.select(
        "group.*", col("value").alias(value_column), "rows_below", "count"
    )


def _histogram(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `rows` per group and value. The result is checkpointed, as band and value ranking both read it."""
    value = col("value")
    band = floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    value_counts = observations.groupBy(*keys, value).agg(F.sum("rows").alias("rows"))
    return checkpoint(
        value_counts.select(
            struct(*keys).alias("group"), band.alias("band"), value, "rows"
        )
    )


def _rank_bands(histogram: DataFrame) -> DataFrame:
    group_window = Window.partitionBy("group")
    row_count = col("rows")
    bands = histogram.groupBy("group", "band").agg(
        F.sum(row_count).alias("rows"),
        F.sum(row_count * col("value").cast("double")).alias("total"),
    )
    return bands.select(
        "group",
        "band",
        row_count,
        (F.sum(row_count).over(group_window.orderBy("band")) - row_count).alias(
            "rows_below"
        ),
        F.sum(row_count).over(group_window).alias("count"),
        (F.sum("total").over(group_window) / F.sum(row_count).over(group_window)).alias(
            "mean"
        ),
    )


def _rank_within_bands(histogram: DataFrame, bands: DataFrame) -> DataFrame:
    offset_in_band = F.sum("rows").over(
        Window.partitionBy("group", "band").orderBy("value")
    ) - col("rows")
    joined = histogram.join(bands.drop("rows"), ["group", "band"])
    return joined.withColumn("rows_below", col("rows_below") + offset_in_band)


def _contains_median() -> Column:
    """Return whether the rank range from `rows_below` to `rows_below + rows` includes a median position."""
    rows_below = col("rows_below")
    count = col("count")
    return (2 * rows_below <= count) & (2 * (rows_below + col("rows")) >= count)
