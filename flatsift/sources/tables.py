"""Output tables stored as plain Parquet directories under a target path, written with Spark's built-in save modes."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from flatsift import files
from flatsift.distributed.lookup import SkewAwareLookup
from flatsift.distributed.scratch import checkpoint, scratch_path
from flatsift.distributed.sieve import bloom_might_contain
from flatsift.distributed.together import run_concurrently
from flatsift.sources.inline import create_inline_table

MAIN_TABLE = "main_table"
SALARY_TABLE = "salary_table"
INFLATION_TABLE = "InflationRate_Table"
BASE_TABLE = "base_table"
RAW_TABLE = "raw_listings.parquet"

# Maps each partition column to the SQL expression that derives it.
Partitioning = Mapping[str, str]
UNPARTITIONED: Partitioning = {}
BY_BATCH: Partitioning = {"batch": "0L"}

_BUCKETS_PER_WRITE = 1024
# To limit small files, inserts go into a bucket that is already being rewritten if it has fewer rows than this.
_SMALL_BUCKET_ROWS = 500_000


def partition_by_year(date_column: str) -> Partitioning:
    """Partition by year, then into one bucket (`piece`) per write task, so changes rewrite only affected buckets."""
    return {
        "year": f"year({date_column})",
        "piece": f"bigint(spark_partition_id() % {_BUCKETS_PER_WRITE})",
    }


BY_POSTING_YEAR = partition_by_year("Date")


def resolve_target(spark: SparkSession, target: str | None) -> str:
    """Return `target`, or a new scratch path in the shared checkpoint directory for trial runs without one."""
    return target or scratch_path(spark, "target")


class _CommitMarker(NamedTuple):
    """Committed table metadata.

    Rows in the `staged` directory supersede the partitions in `replaced`, or the whole table if `replaced` is None.
    """

    schema: dict[str, Any]
    partitioning: Partitioning
    facts: dict[str, Any]
    changes: int = 0
    staged: str | None = None
    replaced: list[str] | None = None


class Table:
    """A plain Parquet table at `<target>/<name>`, with a commit marker under `<target>/_tables/`.

    The marker is written after the data. It keeps an empty table readable, allows adding a column without rewriting
    files, and distinguishes a committed table from a partial write.

    Changes are staged, committed with a single marker write, and only then copied into place. If a job fails at any
    point, `read` returns either the old or the new version, and the next change completes any pending copy.
    """

    def __init__(self, spark: SparkSession, target: str | None, name: str):
        self.spark = spark
        self.target = resolve_target(spark, target)
        self.name = name
        self.path = f"{self.target}/{name}"
        self._own = f"{self.target}/_tables/{name}"

    def exists(self) -> bool:
        marker_data = files.read_json(self.spark, f"{self._own}.json")
        return bool(marker_data) and (
            marker_data["staged"] is not None or files.exists(self.spark, self.path)
        )

    def claim(self) -> Self:
        """Mark the table directory as managed by this library. Raise `FileExistsError` if it holds unmanaged data."""
        claim_path = f"{self._own}.claim.json"
        if not (self.exists() or files.exists(self.spark, claim_path)):
            if files.has_contents(self.spark, self.path):
                raise FileExistsError(
                    f"{self.path} holds data that no job stored; choose another target"
                )
            files.write_json(self.spark, claim_path, {"table": self.name})
        return self

    @property
    def facts(self) -> dict[str, Any]:
        """Custom metadata about the table's contents, recorded atomically with the latest commit."""
        return self._marker.facts

    def read(self) -> DataFrame:
        """Read the table without its partition columns."""
        return self.read_with_folders().drop(*self._marker.partitioning)

    def read_with_folders(self) -> DataFrame:
        """Read the table with its partition columns, so filters on them can prune partitions."""
        marker = self._marker
        if marker.staged is None:
            return self._scan(marker, self.path)
        staged_rows = self._scan(marker, self._own + marker.staged)
        if marker.replaced is None:
            return staged_rows
        is_staged = _partition_path().isin(marker.replaced) | (
            col("piece") >= marker.changes * _BUCKETS_PER_WRITE
        )
        return self._scan(marker, self.path).filter(~is_staged).unionByName(staged_rows)

    def read_years(self, years: Sequence[int]) -> DataFrame:
        """Read the given year partitions, including the partition columns."""
        return self.read_with_folders().filter(col("year").isin(list(years)))

    def years_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct year partition values for `rows`."""
        return [
            year for (year,) in self._filed(rows).select("year").distinct().collect()
        ]

    def replace(
        self,
        rows: DataFrame,
        partitioning: Partitioning = UNPARTITIONED,
        rebalance: bool = False,
        **facts: Any,
    ) -> Self:
        """Overwrite the table's data and schema with `rows`.

        With `rebalance`, rows are shuffled first so each partition gets a small number of evenly sized files.
        """
        rows = _with_partition_columns(rows, partitioning)
        marker = _CommitMarker(
            rows.schema.toNullable().jsonValue(), dict(partitioning), facts
        )
        output_rows = rows.hint("rebalance", *partitioning) if rebalance else rows
        if self.exists():
            self.settle()
            return self._switch_to(output_rows, marker)
        _overwrite(output_rows, self.path, partitioning, "static")
        return self._mark(marker)

    def export(self, rows: DataFrame) -> Self:
        """Overwrite the table without staging, preserving sort order. A failed write leaves no committed table."""
        marker = _CommitMarker(rows.schema.toNullable().jsonValue(), {}, {})
        files.write_json(self.spark, f"{self._own}.json", {})
        _overwrite(rows, self.path, UNPARTITIONED, "static")
        return self._mark(marker)

    def recreate(self, schema: StructType) -> Self:
        """Replace the table with an empty one that has the given schema."""
        return self.replace(self._no_rows(schema))

    def create_if_absent(
        self, schema: StructType, partitioning: Partitioning = UNPARTITIONED
    ) -> Self:
        """Create an empty table if it does not exist."""
        if not self.exists():
            table_schema = _with_partition_columns(
                self._no_rows(schema), partitioning
            ).schema.toNullable()
            files.make_folder(self.spark, self.path)
            self._mark(_CommitMarker(table_schema.jsonValue(), dict(partitioning), {}))
        return self

    def append(self, rows: DataFrame) -> Self:
        """Append `rows`, matching columns by name and casting to the table's types. No files are rewritten."""
        marker = self.settle()
        fields = [
            field
            for field in StructType.fromJson(marker.schema)
            if field.name not in marker.partitioning
        ]
        output_rows = self._filed(
            rows.select(*[col(field.name).cast(field.dataType) for field in fields])
        )
        self._mark(marker._replace(changes=marker.changes + 1, facts={}))
        output_rows.write.mode("append").parquet(
            self.path, partitionBy=list(marker.partitioning)
        )
        return self

    def store_batch(self, batch_id: int, rows: DataFrame) -> Self:
        """Write a micro-batch to its own partition, overwriting it on replay. Requires `BY_BATCH` partitioning."""
        _overwrite(
            rows.withColumn("batch", lit(batch_id)), self.path, BY_BATCH, "dynamic"
        )
        return self

    def add_column(self, name: str, data_type: DataType) -> Self:
        """Append a column to the schema if it is missing. The column is null for existing rows."""
        marker = self._marker
        schema = StructType.fromJson(marker.schema)
        if name in schema.names:
            return self
        return self._mark(
            marker._replace(schema=schema.add(name, data_type).jsonValue())
        )

    def update(self, assignments: Mapping[str, Column]) -> Self:
        """Apply `assignments` to every row. Columns used to derive partition values must not change."""
        marker = self.settle()
        return self._switch_to(
            self.read_with_folders().withColumns(dict(assignments)),
            marker._replace(facts={}),
        )

    def replace_year(self, year: int, rows: DataFrame) -> Self:
        """Overwrite one year partition with the `rows` for that year, leaving other partitions untouched."""
        self.settle()
        partition_paths = [
            path
            for (path,) in self.read_years([year])
            .select(_partition_path())
            .distinct()
            .collect()
        ]
        return self._replace_pieces(
            partition_paths, self._filed(rows).filter(col("year") == year), facts={}
        )

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> Self:
        """Upsert `rows`, replacing all existing rows with the same `key`. The key must determine the year partition."""
        rows = checkpoint(rows)
        if years := self.years_of(rows):
            self._merge(
                SkewAwareLookup(rows.select(*key).distinct(), is_stored=True),
                rows,
                years,
                facts={},
            )
        return self

    def merge(
        self,
        delete: DataFrame,
        insert: DataFrame | None = None,
        within: Sequence[int] | None = None,
        **facts: Any,
    ) -> int:
        """Delete rows whose key is in `delete`, add the rows in `insert`, and return the number of deleted rows.

        The columns of `delete` form the merge key. Only buckets with deletions are rewritten; they are found by
        scanning the keys in the years given by `within` (all by default). The merge is idempotent if `delete`
        includes the keys of `insert`. Requires `partition_by_year` partitioning.
        """
        return self._merge(
            SkewAwareLookup(delete.distinct()),
            None if insert is None else checkpoint(insert),
            within,
            facts,
        )

    def settle(self) -> _CommitMarker:
        """Copy any staged rows into the table directory. Safe to retry until the marker records completion."""
        marker = self._marker
        if marker.staged is None:
            return marker
        staging_path = self._own + marker.staged
        staged_rows = self._scan(marker, staging_path)
        _overwrite(
            staged_rows,
            self.path,
            marker.partitioning,
            "static" if marker.replaced is None else "dynamic",
        )
        empty_partitions = [
            path
            for path in marker.replaced or []
            if not files.exists(self.spark, f"{staging_path}/{path}")
        ]
        empty_df = self._no_rows(staged_rows.drop(*marker.partitioning).schema)
        run_concurrently(
            self.spark,
            lambda path: _overwrite(empty_df, f"{self.path}/{path}", {}, "static"),
            empty_partitions,
        )
        return self._mark(marker._replace(staged=None, replaced=None))._marker

    def _merge(
        self,
        delete_keys: SkewAwareLookup,
        insert: DataFrame | None,
        within: Sequence[int] | None,
        facts: dict,
    ) -> int:
        self.settle()
        key_columns = delete_keys.table.columns
        existing_rows = (
            self.read_with_folders() if within is None else self.read_years(within)
        )
        existing_keys = existing_rows.select("year", "piece", *key_columns)
        might_match = _build_key_prefilter(delete_keys)
        flagged_keys = delete_keys.flag(
            existing_keys.filter(might_match), key_columns, "_doomed"
        )
        flagged_keys = flagged_keys.unionByName(
            existing_keys.filter(~might_match), allowMissingColumns=True
        )
        bucket_stats = flagged_keys.groupBy("year", "piece").agg(
            _partition_path().alias("folder"),
            count("*").alias("rows"),
            count_if("_doomed").alias("deleted"),
        )
        affected_buckets = sorted(
            bucket_stats.filter(col("deleted") > 0).collect(),
            key=lambda bucket: -bucket.rows,
        )

        partition_paths = [bucket.folder for bucket in affected_buckets]
        affected_rows = existing_rows.filter(_partition_path().isin(partition_paths))
        rows = delete_keys.join_to(
            affected_rows.filter(might_match), key_columns, "left_anti"
        )
        if not delete_keys.fits_broadcast:
            # The join shuffled rows by key. Without a rebalance, every task would write a file to every bucket.
            rows = rows.hint("rebalance", "year", "piece").unionByName(
                affected_rows.filter(~might_match)
            )
        if insert is not None:
            smallest_bucket_by_year = {
                bucket.year: bucket.piece
                for bucket in affected_buckets
                if bucket.rows < _SMALL_BUCKET_ROWS
            }
            bucket_overrides = [
                when(col("year") == year, bucket_id)
                for year, bucket_id in smallest_bucket_by_year.items()
            ]
            rows = rows.unionByName(
                self._filed(insert).withColumn(
                    "piece", coalesce(*bucket_overrides, "piece")
                )
            )
        self._replace_pieces(partition_paths, rows, facts)
        return sum(bucket.deleted for bucket in affected_buckets)

    @property
    def _marker(self) -> _CommitMarker:
        if marker_data := files.read_json(self.spark, f"{self._own}.json"):
            return _CommitMarker(**marker_data)
        raise FileNotFoundError(f"no finished table at {self.path}")

    def _mark(self, marker: _CommitMarker) -> Self:
        files.write_json(self.spark, f"{self._own}.json", marker._asdict())
        return self

    def _scan(self, marker: _CommitMarker, path: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(marker.schema)).parquet(path)

    def _filed(self, rows: DataFrame) -> DataFrame:
        """Add partition columns to new `rows`, assigning bucket IDs that no earlier write has used."""
        marker = self._marker
        rows = _with_partition_columns(rows, marker.partitioning)
        if "piece" not in marker.partitioning:
            return rows
        return rows.withColumn(
            "piece", col("piece") + (marker.changes + 1) * _BUCKETS_PER_WRITE
        )

    def _replace_pieces(
        self, partition_paths: list[str], rows: DataFrame, facts: dict[str, Any]
    ) -> Self:
        marker = self._marker
        return self._switch_to(
            rows,
            marker._replace(
                changes=marker.changes + 1, replaced=partition_paths, facts=facts
            ),
        )

    def _switch_to(self, rows: DataFrame, marker: _CommitMarker) -> Self:
        marker = marker._replace(staged=f".staged-{uuid4().hex}")
        rows.write.parquet(
            self._own + marker.staged, partitionBy=list(marker.partitioning)
        )
        self._mark(marker).settle()
        file_system, staging_path = files.resolve_hadoop_path(
            self.spark, self._own + marker.staged
        )
        file_system.delete(staging_path, True)
        return self

    def _no_rows(self, schema: StructType) -> DataFrame:
        return create_inline_table(self.spark, [], schema)


def _with_partition_columns(rows: DataFrame, partitioning: Partitioning) -> DataFrame:
    return rows.withColumns(
        {name: expr(expression) for name, expression in partitioning.items()}
    )


def _build_key_prefilter(keys: SkewAwareLookup) -> Column:
    """Return a predicate that is true for every row whose key is in `keys`, allowing false positives.

    If the keys are too large to broadcast, a Bloom filter keeps most non-matching rows out of the shuffle.
    """
    if keys.fits_broadcast:
        return lit(True)
    # Cast to string so equal keys have the same hash even if one side uses a wider integer type.
    key_hash = xxhash64(*[col(name).cast("string") for name in keys.table.columns])
    return bloom_might_contain(key_hash, keys.table.select(key_hash), is_reused=True)


def _partition_path() -> Column:
    return format_string("year=%d/piece=%d", "year", "piece")


def _overwrite(
    rows: DataFrame, path: str, partitioning: Partitioning, mode: str
) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", mode)
    writer.parquet(path, partitionBy=list(partitioning))
