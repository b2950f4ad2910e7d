"""Read input files as streams and run streaming queries until all available data is processed.

Checkpoints and state are stored under `<target>/progress/`. When a job is restarted, by a scheduler or
after a failure, it resumes with the files it has not yet committed.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flatsift.operators.regions import NOT_RECOGNIZED
from flatsift.plans.cleaning import Cleaning
from flatsift.schemas import CLEAN_LISTINGS
from flatsift.session import overridden
from flatsift.sources.delivery import resolve_input_path, read_input
from flatsift.sources.tables import BY_BATCH, Table

FILES_PER_BATCH = 1_000

# By default, Spark ignores files more than a week older than the newest file it has seen.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
# Late data is always accepted, so state cannot expire. RocksDB keeps it on disk instead of the heap.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_input_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(read_input(spark, folder, table_name).schema)
    reader = reader.options(
        **_NO_FILE_AGE_LIMIT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(resolve_input_path(folder, f"{{{table_name}}}"))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each `key` in a stream, regardless of how late duplicates arrive.

    Streaming `dropDuplicates` shuffles every duplicate. Deduplicating within each Arrow batch first
    prevents a hot key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def run_append_stream(stream: DataFrame, table: Table) -> Table:
    """Append a stream to `table` exactly once. Spark readers see only the files in the sink's commit log."""
    table.create_if_absent(stream.schema)
    _run_query(stream.writeStream.format("parquet").option("path", table.path), table)
    return table


def run_foreach_batch(
    stream: DataFrame, table: Table, process_batch: Callable[[DataFrame], object]
) -> Table:
    """Call `process_batch` with each micro-batch's new or updated rows.

    The callback must be idempotent, as it may be retried after a failure. For stateful streams, it must evaluate
    the batch exactly once, because evaluation updates the state.
    """
    _run_query(
        stream.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: process_batch(batch)
        ),
        table,
    )
    return table


def write_eligible_listings(
    raw_listings: DataFrame, cleaning: Cleaning, table: Table, columns: Sequence[str]
) -> Table:
    """Write `columns` of each eligible listing exactly once. `foreachBatch` allows joining any number of rules."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.store_batch(batch_id, cleaning.select_eligible(batch).select(*columns))

    table.create_if_absent(
        StructType([CLEAN_LISTINGS[name] for name in columns]), BY_BATCH
    )
    _run_query(raw_listings.writeStream.foreachBatch(write_batch), table)
    return table


def get_eligible_stream(
    raw_listings: DataFrame, cleaning: Cleaning, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Return a stream of eligible listings with the given `columns`, for the job that writes `table`.

    Large region rule sets require joins that streaming does not support, so in that case the rows are written to an
    intermediate table and streamed from there. When a rule set grows too large to inline, earlier rows are
    replayed, so callers must deduplicate by ID.
    """
    if cleaning.rules.is_inline:
        return cleaning.select_eligible(raw_listings).select(*columns)
    eligible_table = write_eligible_listings(
        raw_listings,
        cleaning,
        Table(table.spark, table.target, f"eligible/{table.name}"),
        columns,
    )
    reader = table.spark.readStream.schema(eligible_table.read().schema).options(
        **_NO_FILE_AGE_LIMIT_OPTIONS, recursiveFileLookup=True
    )
    # Region is non-nullable in the checkpointed state schema, but file sources read every column as nullable.
    return reader.parquet(eligible_table.path).fillna({"Region": NOT_RECOGNIZED})


def _run_query(writer: DataStreamWriter, table: Table) -> None:
    spark = table.spark
    with overridden(
        spark,
        (
            {}
            if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            else _ROCKSDB_STATE_STORE_CONF
        ),
    ):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{table.target}/progress/{table.name}"
        )
    query.awaitTermination()
