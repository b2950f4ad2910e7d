"""Incrementally refresh a stored table from raw files and a change feed.

A narrow version log is stored next to the table. It has one row per ingested change and per eligible raw row, with the
offer key and a digest of the values. The log alone determines which listing version represents each offer, so a refresh
(numbered by `turn`) reads only the new files, the log, and older files containing a listing that becomes current again.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from flatsift import files, schemas
from flatsift.distributed.lookup import SkewAwareLookup, lookup_join
from flatsift.distributed.scratch import checkpoint
from flatsift.operators.changes import UPSERT, get_all_versions, apply_changes
from flatsift.operators.reposts import fingerprint, recency_sort_key
from flatsift.plans.cleaning import Cleaning
from flatsift.sources.delivery import resolve_input_path, read_input
from flatsift.sources.inline import create_inline_table
from flatsift.sources.tables import BY_POSTING_YEAR, Partitioning, Table

# Columns of the version log besides `Id`, the posting `Date` and `offer`.
VERSION_COLUMNS = ("changed_at", "change_id", "op", "digest", "file", "turn")
_SOURCES = ("raw_listings", "listing_changes")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Derivation:
    """Defines how a table is derived from raw listings, keeping only the latest listing per offer.

    `build` transforms any raw rows into table rows. `describe` returns the `Id`, `Date` and `offer` of raw rows and
    preserves the `VERSION_COLUMNS`; `offer` is null for ineligible rows. `basis` identifies all other dependencies of
    the result. If `has_reposts` is false, each listing is its own offer, which is constant across its versions.
    """

    build: Callable[[DataFrame], DataFrame]
    describe: Callable[[DataFrame], DataFrame]
    partitioning: Partitioning
    basis: str = ""
    has_reposts: bool = True


def cleaned_table_derivation(cleaning: Cleaning) -> Derivation:
    """Return the cleaned table's derivation, keyed by fingerprint and dependent on rules, exemptions and settings."""

    def describe(raw_df: DataFrame) -> DataFrame:
        return cleaning.screen(raw_df, VERSION_COLUMNS).withColumn(
            "offer", when(isnull("failed"), fingerprint())
        )

    lookup_paths = [
        resolve_input_path(cleaning.folder, name, cleaning.settings)
        for name in ("region_rules", "repair_exemptions")
    ]
    basis = repr(
        (cleaning.settings, sorted(files.stamps(cleaning.spark, *lookup_paths)))
    )
    return Derivation(
        lambda raw_df: cleaning.of(raw_df).cleaned, describe, BY_POSTING_YEAR, basis
    )


def build_from_raw(table: Table, folder: str, derivation: Derivation) -> Table:
    """Build `table` from the raw listings only, and record its source files in the table metadata."""
    file_stamps = files.stamps(table.spark, resolve_input_path(folder, "raw_listings"))
    df = derivation.build(read_input(table.spark, folder, "raw_listings"))
    return table.replace(
        df,
        derivation.partitioning,
        basis=derivation.basis,
        files=sorted(file_stamps),
        turn=0,
    )


def refresh_incrementally(
    table: Table,
    folder: str,
    derivation: Derivation,
    with_feed: bool = True,
    ids_are_new: bool = False,
) -> Table:
    """Merge the new raw files and changes in `folder` into `table`, building it first if it does not exist.

    No data is read or written if there are no new files. The table is fully rebuilt if its `basis` has changed or an
    ingested file was modified or deleted. The table's marker commits the refresh, so an interrupted run can be retried.

    Set `ids_are_new` if no id in the new files appears in an older file, which avoids a scan of the version log.
    """
    inputs = _InputFiles(table.spark, folder, with_feed)
    version_log = Table(table.spark, table.target, f"versions/{table.name}")
    stored_metadata = (
        table if table.exists() else build_from_raw(table, folder, derivation)
    ).facts
    ingested_stamps = set(stored_metadata.get("files", ()))
    metadata = {"basis": derivation.basis, "files": sorted(inputs.stamps)}
    if (
        stored_metadata.get("basis") != derivation.basis
        or ingested_stamps - inputs.stamps
    ):
        _log.info("rebuilding %s: it does not rest on these inputs", table.path)
        snapshot_df = apply_changes(
            *[df.drop("file") for df in inputs.read(inputs.stamps)]
        )
        return table.replace(
            derivation.build(snapshot_df), derivation.partitioning, **metadata, turn=0
        )
    if ingested_stamps == inputs.stamps:
        table.settle()
        return table

    turn = stored_metadata["turn"] + 1
    incoming_df = inputs.versions(inputs.stamps - ingested_stamps).withColumn(
        "turn", lit(turn)
    )
    if turn == 1:
        incoming_df = incoming_df.unionByName(
            inputs.versions(ingested_stamps).withColumn("turn", lit(0))
        )
    write_log = version_log.replace if turn == 1 else version_log.append
    # Skip raw rows with a null offer: they can neither represent an offer nor supersede a version that does.
    should_log = (
        col("offer").isNotNull()
        | col("changed_at").isNotNull()
        | col("change_id").isNotNull()
    )
    write_log(
        derivation.describe(incoming_df)
        .filter(should_log)
        .select("Id", "Date", "offer", *VERSION_COLUMNS)
    )

    changed_df = checkpoint(
        _changed_offers(version_log.read(), turn, ids_are_new, derivation.has_reposts)
    )
    upsert_keys_df = changed_df.filter(col("after").isNotNull()).select(
        "after.Id", "after.digest", "after.file"
    )
    source_stamps = {
        stamp for (stamp,) in upsert_keys_df.select("file").distinct().collect()
    }
    upserts_df = SkewAwareLookup(upsert_keys_df, is_stored=True).join_to(
        inputs.versions(source_stamps), upsert_keys_df.columns, "left_semi"
    )
    stale_ids_df = changed_df.select(
        explode(array("before.Id", "after.Id")).alias("Id")
    )
    table.merge(
        stale_ids_df,
        derivation.build(upserts_df.select(*schemas.RAW_COLUMNS)),
        **metadata,
        turn=turn,
    )
    return table


class _InputFiles:
    """A snapshot of the raw listing and change feed files, identified by their fingerprints (`stamps`)."""

    def __init__(self, spark: SparkSession, folder: str, with_feed: bool):
        self._spark = spark
        self._paths = {name: {} for name in _SOURCES}
        for name in _SOURCES if with_feed else _SOURCES[:1]:
            read_input(spark, folder, name)
            self._paths[name] = files.stamps(spark, resolve_input_path(folder, name))
        self.stamps = set().union(*self._paths.values())

    def read(self, stamps: set[int]) -> Iterator[DataFrame]:
        """Yield the raw rows, then the changes, from the given files, with the source file's fingerprint in `file`."""
        for name, paths in self._paths.items():
            if selected_paths := [
                path for stamp, path in paths.items() if stamp in stamps
            ]:
                df, stamp = (
                    self._spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(
                        *selected_paths
                    ),
                    files.source_file_fingerprint(),
                )
            else:
                df, stamp = create_inline_table(
                    self._spark, [], schemas.INPUT_SCHEMAS[name]
                ), lit(0).cast("long")
            yield df.withColumn("file", stamp)

    def versions(self, stamps: set[int]) -> DataFrame:
        digest = xxhash64(
            *[concat(lit(f"{name}="), name) for name in schemas.RAW_COLUMNS]
        )
        return get_all_versions(*self.read(stamps)).withColumn("digest", digest)


def _changed_offers(
    log_df: DataFrame, turn: int, ids_are_new: bool, has_reposts: bool
) -> DataFrame:
    """Return the offers whose current listing or its values changed in `turn`, with `before` and `after` states."""

    def semi_join_log(join_key: str, df: DataFrame) -> DataFrame:
        return lookup_join(
            log_df, df.select(join_key).distinct(), [join_key], "left_semi"
        )

    incoming_df = log_df.filter(col("turn") == turn)
    affected_df = incoming_df if ids_are_new else semi_join_log("Id", incoming_df)
    # All versions of every listing that ever shared an offer with a listing affected by this refresh.
    related_df = (
        semi_join_log("Id", semi_join_log("offer", affected_df))
        if has_reposts
        else affected_df
    )
    # Raw rows have a null `changed_at`, so any change supersedes them.
    version = struct("changed_at", "change_id", "op", "offer", "Date", "digest", "file")
    states = [
        struct(
            lit(snapshot).alias("moment"),
            F.max(when(in_snapshot, version)).alias("latest"),
        )
        for snapshot, in_snapshot in (
            ("before", col("turn") < turn),
            ("after", lit(True)),
        )
    ]
    latest_df = (
        related_df.groupBy("Id")
        .agg(array(*states).alias("states"))
        .select("Id", inline("states"))
    )
    active_df = latest_df.select("Id", "moment", "latest.*").filter(
        (col("op") == UPSERT) & col("offer").isNotNull()
    )
    listing = (
        recency_sort_key()
        .withField("digest", col("digest"))
        .withField("file", col("file"))
    )
    latest_listings = [
        F.min(when(col("moment") == snapshot, listing)).alias(snapshot)
        for snapshot in ("before", "after")
    ]
    # The rows are already partitioned by `Id`, so grouping by it needs no extra shuffle.
    by_offer = active_df.groupBy("offer" if has_reposts else "Id")
    return by_offer.agg(*latest_listings).filter(
        ~col("before.digest").eqNullSafe(col("after.digest"))
    )
