"""Incrementally load scraper export files into the cleaned table, ingesting each once and reconciling line counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, xxhash64
from pyspark.sql.types import StructType

from flatsift.distributed.columns import with_columns_once
from flatsift.distributed.lookup import lookup_join
from flatsift.distributed.scratch import checkpoint, scratch_table
from flatsift.distributed.sieve import bloom_might_contain
from flatsift.jobs.incremental import BY_CREATION_YEAR
from flatsift.jobs.versions import (
    refresh_incrementally,
    cleaned_table_derivation,
    build_from_raw,
)
from flatsift.operators.areas import fill_missing_areas
from flatsift.operators.reposts import (
    FINGERPRINT,
    keep_latest_per_fingerprint,
    recency_sort_key,
    with_fingerprint,
)
from flatsift.plans.cleaning import Cleaning
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.delivery import read_input
from flatsift.sources.export_lines import STATUS_OK, flatten_export_lines
from flatsift.sources.tables import MAIN_TABLE, RAW_TABLE, Table

LOADED_FILES_TABLE = "loaded_export_files"
REJECTED_LINES_TABLE = "quarantine/delivered_lines"


def load_export_files(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load new export files into the target's raw table and `main_table`, and report on all files loaded so far.

    The first run initializes both tables from the delivery's raw listings. A valid line is loaded unless its id is
    already stored or appears on an earlier line; malformed lines go to `quarantine/delivered_lines`. Marking a file
    as loaded happens last, and each step skips rows it has already written, so an interrupted run is safe to retry.

    Returns one row per file: the run that loaded it, its line counts by outcome, how many of its listings are `kept`
    in `main_table`, and how many cleaned listings from earlier files it `displaced` as reposts.
    """
    return _Intake(Cleaning(spark, folder, settings), target).take_in().account()


def load_export_deliveries(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    first_run_before: str = "export-2023-07",
) -> DataFrame:
    """Load a backlog like `load_export_files` in two runs, starting with file names that sort before `first_run_before`."""
    return (
        _Intake(Cleaning(spark, folder, settings), target)
        .take_in(first_run_before)
        .take_in()
        .account()
    )


class _Intake:
    """Loads export files into a target's tables. Raw rows record their source in `file_name`."""

    def __init__(self, cleaning: Cleaning, target: str | None):
        spark = cleaning.spark
        self._cleaning = cleaning
        self._derivation = cleaned_table_derivation(cleaning)
        self._lines = read_input(spark, cleaning.folder, "export_lines")
        self._raw = Table(spark, target, RAW_TABLE).claim()
        self._main, self._refused, self._taken = (
            Table(spark, self._raw.target, name)
            for name in (MAIN_TABLE, REJECTED_LINES_TABLE, LOADED_FILES_TABLE)
        )
        if not self._taken.exists():
            self._raw.replace(
                cleaning.raw.withColumn("file_name", lit(None).cast("string")),
                BY_CREATION_YEAR,
            )
            build_from_raw(self._main, self._raw.target, self._derivation)
            self._refused.create_if_absent(
                self._lines.withColumn("status", lit(STATUS_OK)).schema
            )
            self._taken.create_if_absent(
                StructType.fromDDL("file_name string, run_no int, line_count bigint")
            )

    def take_in(self, file_name_cutoff: str | None = None) -> "_Intake":
        source_df = (
            self._lines
            if file_name_cutoff is None
            else self._lines.filter(col("file_name") < file_name_cutoff)
        )
        flattened_df = flatten_export_lines(
            lookup_join(source_df, self._taken.read(), ["file_name"], "left_anti")
        )
        is_valid = col("status") == STATUS_OK
        lines_df = scratch_table(
            flattened_df.withColumn("payload", when(~is_valid, col("payload")))
        )
        if lines_df.isEmpty():
            return self

        row_number = F.row_number().over(
            Window.partitionBy("id").orderBy("file_name", "line_id")
        )
        _append_missing(
            self._raw,
            lines_df.filter(is_valid)
            .withColumn("place", row_number)
            .filter("place = 1"),
            "id",
        )
        _append_missing(self._refused, lines_df.filter(~is_valid), "line_id")
        refresh_incrementally(
            self._main,
            self._raw.target,
            self._derivation,
            with_feed=False,
            ids_are_new=True,
        )
        run_no = 1 + (self._taken.read().agg(F.max("run_no")).first()[0] or 0)
        line_counts_df = lines_df.groupBy("file_name").agg(
            count("*").alias("line_count")
        )
        self._taken.append(line_counts_df.withColumn("run_no", lit(run_no)))
        return self

    def account(self) -> DataFrame:
        loaded_df = self._raw.read().filter(col("file_name").isNotNull())
        flagged_df = loaded_df.withColumn(
            "is_kept", col("id").isin(self._main.read().select("Id"))
        )
        metric_dfs = [
            self._refused.read()
            .groupBy("file_name")
            .agg(count("*").alias("quarantined")),
            flagged_df.groupBy("file_name").agg(
                count("*").alias("loaded"), count_if("is_kept").alias("kept")
            ),
            self._displacements(loaded_df)
            .groupBy("file_name")
            .agg(count("*").alias("displaced")),
        ]
        report_df = self._taken.read()
        for metric_df in metric_dfs:
            report_df = report_df.join(metric_df, "file_name", "left")
        already_known = (col("line_count") - col("quarantined") - col("loaded")).alias(
            "already_known"
        )
        return report_df.fillna(0).select(
            "file_name",
            "run_no",
            "line_count",
            "quarantined",
            already_known,
            "loaded",
            "kept",
            "displaced",
        )

    def _displacements(self, loaded_df: DataFrame) -> DataFrame:
        """Return one row for each time a file superseded an offer's latest listing, if that listing had passed cleaning."""
        eligible_df = with_fingerprint(
            self._cleaning.select_eligible(self._raw.read(), carried=["file_name"])
        )
        # Only offers with a loaded listing can have had one superseded, so the rest need no reprocessing.
        offer_hash = xxhash64(FINGERPRINT)
        loaded_offers_df = checkpoint(
            with_fingerprint(self._cleaning.select_eligible(loaded_df)).select(
                offer_hash
            )
        )
        candidates_df = with_columns_once(eligible_df, {"offer": offer_hash}).filter(
            bloom_might_contain(col("offer"), loaded_offers_df)
        )
        latest_per_file_df = keep_latest_per_fingerprint(
            fill_missing_areas(candidates_df, self._cleaning.settings.lenient()),
            within=["file_name"],
        )
        earlier_files_window = (
            Window.partitionBy(FINGERPRINT)
            .orderBy("file_name")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        previous_latest = F.min(
            struct(recency_sort_key().alias("recency"), "rejection")
        ).over(earlier_files_window)
        assessed_df = self._cleaning.repair_and_assess(latest_per_file_df).withColumn(
            "standing", previous_latest
        )
        return assessed_df.filter(
            (recency_sort_key() < col("standing.recency"))
            & col("standing.rejection").isNull()
        )


def _append_missing(table: Table, df: DataFrame, key: str) -> None:
    """Append the rows of `df` whose `key` is not yet in `table`. Only the table's key column is read."""
    existing_keys_df = lookup_join(
        table.read().select(key), df.select(key), [key], "left_semi"
    )
    table.append(df.join(existing_keys_df.distinct(), key, "left_anti"))
