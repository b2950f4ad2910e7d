"""Intermediate results, stored in the shared checkpoint folder so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flatsift import files


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_folder = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_folder and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(shared_folder or tempfile.mkdtemp(prefix="flatsift-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the checkpoint folder."""
    return f"{_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and truncate the lineage. Use for results that are read more than once."""
    _checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as temporary Parquet files that are deleted when the application exits.

    Unlike `checkpoint`, this allows column pruning and row group skipping, and gives the planner the actual size.
    Iterative algorithms need that: a checkpoint inherits its plan's size estimate, which compounds with every self-join.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)
