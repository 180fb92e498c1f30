"""Intermediate tables and files in the folder that all executors share (``spark.checkpoint.dir``).

A saved table is computed once, is read back as a plain scan and outlives the executors that wrote it. Files that
tasks write themselves get a name of their own per attempt; only the names that a committed table lists count, so a
repeated or speculative task leaves no half-written file in use.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from cardlens.session import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, label: str) -> str:
    """The name of a new folder below the session's shared folder; nothing is created yet."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def save_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the frame that reads it back."""
    path = shared_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named by a plain path or by a file:, hdfs:, s3:, s3a: or gs: address."""
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", uri))
    return fs.FileSystem.from_uri(uri)
