"""Apply vectorised functions to text columns in size-bounded batches."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    xxhash64,
)

BATCH_BYTES = 1 << 20
# Minimum size counted per row, which also caps the number of rows in a batch.
_ROW_BYTES = 256


def text_or_empty(name: str) -> Column:
    """Return the column `name` as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def hash_key_column(name: str, seed: int = 0) -> Column:
    """Return a stable 64-bit hash of a key column. The key is cast to string first, so its type does not matter."""
    return xxhash64(lit(seed), col(name).cast("string"))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid4().hex}"


def bounded_slices(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes` bytes (elements, for lists). An oversized value gets its own slice."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = np.append(
        0, np.maximum(sizes.fill_null(0).to_numpy(), _ROW_BYTES).cumsum()
    )
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def apply_arrow_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF. The first column determines the batch boundaries."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in bounded_slices(arrays[0], max_bytes):
                yield func(*[array[row_slice] for array in arrays])

    arguments = F.struct(
        *[column.alias(f"argument_{index}") for index, column in enumerate(columns)]
    )
    return arrow_udf(process_batches, return_type)(arguments)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing any existing columns with the same names.

    The struct is expanded with a single-row generator, so a downstream filter on a field does not recompute it.
    """
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, struct)
    return (
        struct_df.drop(*struct_df.schema[temp_name].dataType.names)
        .select("*", inline(F.array(temp_name)))
        .drop(temp_name)
    )


def filter_by_annotation(
    df: DataFrame,
    text: str,
    annotate: Callable[[DataFrame], DataFrame],
    condition: Column,
) -> DataFrame:
    """Filter `df` by a `condition` on the columns that `annotate` derives from `text`, keeping the input schema."""
    wrapped_df = df.select(F.struct("*").alias("row"), col(text).alias("text"))
    return annotate(wrapped_df).filter(condition).select("row.*")
