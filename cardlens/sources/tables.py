"""Table readers.

``read_table`` reads ``<data_dir>/<name>.parquet`` (or a CSV file with a header) with the
declared schema, so the scan never infers types and Catalyst can prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.sources.schemas import TABLE_SCHEMAS


class MissingColumnsError(ValueError):
    """A source lacks required columns."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def modified_at(spark: SparkSession, path: str) -> int | None:
    """When a file or folder in any store that Spark reads was last changed (milliseconds); None if there is none."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(target).getModificationTime() if store.exists(target) else None


def require_columns(df: DataFrame, required, what: str = "input") -> None:
    """Raise naming every required column the frame lacks (schema only, no job)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")


def read_source(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str | None = None) -> DataFrame:
    """Read a Parquet or CSV source. Parquet keeps its stored types; CSV gets ``schema``."""
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    return spark.read.parquet(path)


def conform(df: DataFrame, schema: StructType, optional=()) -> DataFrame:
    """Select the schema's columns in order with their declared types.

    Optional columns missing from the source become NULL; any other missing column raises.
    """
    require_columns(df, [f.name for f in schema.fields if f.name not in set(optional)])
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named input table with its declared column types."""
    df = read_source(spark, table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    optional = {"interchange_fee"} if name == "payments" else set()
    if name == "decline_codes":
        optional = {"recommended_wait_min_minutes", "recommended_wait_max_minutes", "policy_note"}
    return conform(df, schema, optional)
