"""Helpers for marker files and file listings on any Hadoop-compatible file system configured in Spark."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import xxhash64


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_contents(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file or a non-empty folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a JSON marker file atomically, so that readers never see a partial write."""
    file_system, temp_path = resolve_hadoop_path(spark, f"{path}.draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(file_system, temp_path, hadoop.Path(path), options)


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON marker file, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def source_file_fingerprint() -> Column:
    """Hash the path, size and modification time of each row's source file."""
    return xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def stamps(spark: SparkSession, *paths: str) -> dict[int, str]:
    """Return the paths of the data files at or under `paths`, keyed by fingerprint. No file is opened."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(paths))
    )
    return dict(files_df.select(source_file_fingerprint(), "path").collect())
