"""Helpers for file operations that the DataFrame API does not expose, on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``. Spark treats write paths as literals but read paths as globs."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def file_count(spark: SparkSession, path: str) -> int:
    """Count the files under ``path``, including marker files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when data files under ``path`` are added, removed or rewritten.

    Ignores marker and hidden files, which Spark does not read, as well as directory modification times.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    count, digest = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{qualified_path(spark, path)}:{count}:{digest}"


def completed_folders(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent_dir`` that contain a ``_SUCCESS`` marker."""
    fs, pattern = _resolve_hadoop_path(spark, f"{escape_glob(parent_dir)}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    )
