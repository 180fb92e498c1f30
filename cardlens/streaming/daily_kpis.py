"""The daily payment KPI mart kept current from the attempts stream.

A streaming aggregation keyed by calendar date holds one state row per day (a few
hundred per year), so every late row, however late, revises its own date and no
watermark has to drop anything. Each trigger writes the complete per-day result as a
version of its own, so readers never meet a half-written mart; the state store checkpoint
makes restarts exact, and a replayed trigger rewrites only its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.payments import is_failed, is_success, sum_where
from cardlens.plans.payment_kpis import daily_kpi_columns
from cardlens.sources.schemas import PAYMENTS


def daily_counts(attempts: DataFrame) -> DataFrame:
    """Per-day counts and sums; works on a batch or a streaming frame."""
    return attempts.groupBy(F.to_date("payment_timestamp").alias("report_date")).agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.count_if(is_success()).alias("success_txns"),
        F.count_if(is_failed()).alias("failed_txns"),
        F.sum("amount").alias("total_amount"),
        sum_where(is_failed(), "amount").alias("failed_amount_pool"),
    )


def current_kpis(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of the mart."""
    versions = spark.read.parquet(target)
    latest = versions.agg(F.max("batch_id")).scalar()
    return versions.where(F.col("batch_id") == latest).drop("batch_id")


def run_daily_kpis_stream(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Fold every uncommitted file of ``source_dir`` into the daily mart at ``target``."""
    stream = spark.readStream.schema(PAYMENTS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        daily_kpi_columns(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    q = (
        daily_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return current_kpis(spark, target)
