"""Single evaluation of expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace `columns` at the end of the schema, evaluating each only once per row.

    Spark pushes a filter below `withColumns` by inlining each column's expression into the predicate. In a chain
    of conditional updates, this can duplicate a regular expression dozens of times. Predicate pushdown stops at
    a generator, so the values are passed through one that yields exactly one row.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    replaced_columns = [df[name] for name in columns if name in df.columns]
    return df.select("*", inline(array(values))).drop(*replaced_columns)
