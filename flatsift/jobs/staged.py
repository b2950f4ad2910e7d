"""Run cleaning in five persisted stages, so an interrupted run on a large delivery can resume."""

from collections.abc import Callable
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from flatsift import files
from flatsift.operators.areas import fill_missing_areas, repair_areas
from flatsift.operators.outliers import flag_outliers
from flatsift.operators.reposts import deduplicate
from flatsift.plans.cleaning import CLEANING_INPUTS, Cleaning, select_accepted_listings
from flatsift.settings import DEFAULT_SETTINGS, Settings
from flatsift.sources.delivery import resolve_input_path
from flatsift.sources.tables import (
    BY_POSTING_YEAR,
    MAIN_TABLE,
    UNPARTITIONED,
    Partitioning,
    Table,
    resolve_target,
)


class _Stage(NamedTuple):
    name: str
    table: str
    apply: Callable[[Cleaning, DataFrame], DataFrame]
    partitioning: Partitioning = UNPARTITIONED


def _deduplicate(cleaning: Cleaning, base: DataFrame) -> DataFrame:
    return deduplicate(base)


def _fill_missing_areas(cleaning: Cleaning, deduplicated: DataFrame) -> DataFrame:
    return fill_missing_areas(deduplicated, cleaning.settings).filter(
        col("livingArea").isNotNull()
    )


def _repair_areas(cleaning: Cleaning, filled: DataFrame) -> DataFrame:
    return repair_areas(filled, cleaning.exemptions, cleaning.settings)


def _drop_outliers(cleaning: Cleaning, repaired: DataFrame) -> DataFrame:
    return select_accepted_listings(flag_outliers(repaired, cleaning.settings))


_STAGES = (
    _Stage("build_base_listings", "stages/base", Cleaning.select_eligible),
    _Stage("dedupe_listings", "stages/deduplicated", _deduplicate),
    _Stage("fill_missing_area", "stages/filled", _fill_missing_areas),
    _Stage("repair_apartment_area", "stages/repaired", _repair_areas),
    _Stage("clean_listings", MAIN_TABLE, _drop_outliers, BY_POSTING_YEAR),
)


class _StageProgress:
    """Tracks which run completed each stage, persisted in the JSON file at `path`."""

    def __init__(self, cleaning: Cleaning, path: str, tables: list[Table]):
        self._spark, self._path = cleaning.spark, path
        input_paths = [
            resolve_input_path(cleaning.folder, name, cleaning.settings)
            for name in CLEANING_INPUTS
        ]
        self._inputs = {
            "files": sorted(files.stamps(self._spark, *input_paths)),
            "settings": repr(cleaning.settings),
        }

        saved_state = files.read_json(self._spark, path)
        run_numbers = (
            saved_state["stored_by_run"]
            if saved_state and saved_state["inputs"] == self._inputs
            else []
        )
        self._run_no = max(run_numbers, default=0) + 1
        self.stored_by_run = run_numbers[: len(list(takewhile(Table.exists, tables)))]
        self._save()

    def finish_stage(self) -> None:
        self.stored_by_run.append(self._run_no)
        self._save()

    def _save(self) -> None:
        files.write_json(
            self._spark,
            self._path,
            {"inputs": self._inputs, "stored_by_run": self.stored_by_run},
        )


def clean_in_stages(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    last_stage: int = len(_STAGES),
) -> DataFrame:
    """Run the pending cleaning stages through `last_stage`, and summarize all completed stages.

    Each stage reads the previous stage's table and writes its own, so no repair is ever applied twice.
    A stage is complete once it is recorded in `stages/progress.json`, which happens after its table is fully
    written. Progress is reset if the settings or any input file's path, size or modification time have changed.
    """
    if not 1 <= last_stage <= len(_STAGES):
        raise ValueError(f"stages are numbered from 1 to {len(_STAGES)}")
    cleaning, target = Cleaning(spark, folder, settings), resolve_target(spark, target)
    tables = [Table(spark, target, stage.table) for stage in _STAGES]
    progress = _StageProgress(cleaning, f"{target}/stages/progress.json", tables)

    for index in range(len(progress.stored_by_run), last_stage):
        stage, source_df = _STAGES[index], (
            tables[index - 1].read() if index else cleaning.raw
        )
        tables[index].replace(stage.apply(cleaning, source_df), stage.partitioning)
        progress.finish_stage()

    summaries = [
        _summarize_stage(index, tables[index], run_no)
        for index, run_no in enumerate(progress.stored_by_run)
    ]
    return reduce(DataFrame.unionByName, summaries)


def resume_stopped_cleaning(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    stop_after: int = 3,
) -> DataFrame:
    """Clean through stage `stop_after`, then resume in a second run. `run_no` shows which run wrote each stage."""
    target = resolve_target(spark, target)
    clean_in_stages(
        spark, folder, target=target, settings=settings, last_stage=stop_after
    )
    return clean_in_stages(spark, folder, target=target, settings=settings)


def _summarize_stage(index: int, table: Table, run_no: int) -> DataFrame:
    return table.read().agg(
        lit(index + 1).alias("stage_no"),
        lit(_STAGES[index].name).alias("stage"),
        count("*").alias("row_count"),
        zeroifnull(F.sum(col("livingArea").cast("decimal(20,0)")))
        .try_cast("bigint")
        .alias("area_sum"),
        lit(run_no).alias("run_no"),
    )
