"""Mode (most frequent value) aggregation per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct


def mode_per_group(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: str | None = None
) -> DataFrame:
    """Return each group's most frequent non-null value and its frequency as `votes`. Ties go to the smallest value.

    Unlike Spark's `mode`, this never holds all of a group's distinct values in memory at once.
    """
    grouped = df.filter(col(value_column).isNotNull()).groupBy(*keys, value_column)
    value_counts = grouped.agg(F.sum(weight or lit(1)).alias("votes"))
    mode = F.min(struct((-col("votes")).alias("deficit"), col(value_column)))
    return value_counts.groupBy(*keys).agg(
        mode[value_column].alias(value_column), (-mode["deficit"]).alias("votes")
    )
