"""Tables that a job replaces on every run without deleting anything.

A run writes a new version below the table's folder. Readers take the newest version that was written to the end, so
they never see half a table, and a failed run leaves the one before in use. Old versions are the owner's to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DONE = "_SUCCESS"  # Spark writes this file last


def _versions(spark: SparkSession, target: str, mark: str) -> list[tuple[str, bool]]:
    """Names of all versions in order, and whether each is complete."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(target)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return []
    names = sorted(x.getPath().getName() for x in store.listStatus(folder) if x.getPath().getName().startswith("v"))
    return [(name, store.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{target}/{name}/{mark}"))) for name in names]


def next_version(spark: SparkSession, target: str, mark: str = DONE) -> str:
    """A new folder name below ``target`` that sorts after all versions there; nothing is created yet."""
    last = max((int(name[1:].split("-")[0]) for name, _ in _versions(spark, target, mark)), default=0)
    return f"{target}/v{last + 1:09d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, target: str, mark: str = DONE) -> str | None:
    """The folder of the newest complete version; None if there is none."""
    complete = [name for name, done in _versions(spark, target, mark) if done]
    return f"{target}/{complete[-1]}" if complete else None


def publish(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as the table's new version and return what was written. ``df`` may read the version before."""
    path = next_version(df.sparkSession, target)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The table as the last complete run left it."""
    path = current_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no complete version of a table in {target}")
    return spark.read.parquet(path)
