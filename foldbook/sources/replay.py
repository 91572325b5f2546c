"""Read a stored table as a stream, to backfill a monitor or incrementally ingest new files from a directory."""

from __future__ import annotations

import hashlib
import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from foldbook.sources.files import completed_folders, file_count, fingerprint, is_folder
from foldbook.sources.tables import SCHEMAS, read_table, table_path

MAX_FILES_PER_BATCH = 10_000


def stream_table(
    spark: SparkSession, data_dir: str, name: str, work_dir: str, num_batches: int = 3
) -> DataFrame:
    """Read an input table as a stream that processes its existing files in about ``num_batches`` micro-batches.

    A directory is read in place, including files that arrive later. A file stream cannot split a file across
    micro-batches, so a single-file table is first split into smaller files under ``work_dir``. A restart reuses
    those files, or raises ``ValueError`` if the source file has changed.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if not is_folder(spark, path):
        path = _split_into_files(df, path, f"{work_dir}/pieces/{name}", num_batches)
    files_per_batch = min(
        max(1, round(file_count(spark, path) / num_batches)), MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _split_into_files(
    df: DataFrame, source_path: str, staging_dir: str, num_files: int
) -> str:
    version = hashlib.sha256(
        fingerprint(df.sparkSession, source_path).encode()
    ).hexdigest()[:24]
    completed_dirs = completed_folders(df.sparkSession, staging_dir)
    if completed_dirs and not completed_dirs[0].startswith(version):
        raise ValueError(
            f"{source_path} has changed since this stream began; only a folder can be followed as it grows"
        )
    if completed_dirs:
        return f"{staging_dir}/{completed_dirs[0]}"
    path = f"{staging_dir}/{version}-{uuid.uuid4().hex}"
    options = {
        "maxRecordsPerFile": str(math.ceil(df.count() / num_files)),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    df.write.options(**options).parquet(path)
    return path
