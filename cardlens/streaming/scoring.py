"""Transaction scoring as a restartable stream in which late rows correct earlier scores.

A transaction's features depend on the same user's previous transaction in time. Each micro-batch is added to the
history under ``<target>/history/batch_id=<n>``. The rows to score are the new ones and those that a new row now
precedes; their scores go to ``<target>/scores/batch_id=<n>``, and the latest score of a transaction holds. A batch that
is replayed overwrites its own folders and reads only the history up to itself, so the result is the same for every
split, row order and restart. Users meet their neighbours by position, so a busy account is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cardlens.functions.risk import NO_PREVIOUS_MINUTES, flag_columns
from cardlens.operators.sequence import with_neighbor
from cardlens.plans.model import Artifact, fraud_probability
from cardlens.plans.risk import TIME_ORDER, apply_vocabulary
from cardlens.sources.fraud import parse_transaction_time
from cardlens.sources.schemas import FRAUD_BASE_COLUMNS, SCORING_RAW

OUTPUT_COLUMNS = ["transaction_id", "user_id", "transaction_time", "inter_txn_minutes", "fraud_probability", "predicted_state"]


def rows_to_score(history: DataFrame, batch_id: int) -> DataFrame:
    """Rows of ``history`` (with their ``batch_id``) whose gap the batch sets or changes, with gap_micros and inter_txn_minutes."""
    known = history.where(F.col("batch_id") <= batch_id)
    users = known.where(F.col("batch_id") == batch_id).select("user_id").distinct()
    of_users = known.join(users, "user_id", "left_semi")
    rows = with_neighbor(of_users, "user_id", TIME_ORDER, ["transaction_time", "batch_id"], later=False, prefix="prev_")
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_transaction_time"), F.col("transaction_time"))
    minutes = F.coalesce(gap.cast("double") / F.lit(60_000_000.0), F.lit(NO_PREVIOUS_MINUTES))
    changed = (F.col("batch_id") == batch_id) | F.coalesce(F.col("prev_batch_id") == batch_id, F.lit(False))
    return rows.where(changed).select(*FRAUD_BASE_COLUMNS, gap.alias("gap_micros"), minutes.alias("inter_txn_minutes"))


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per transaction: what the last batch that scored it says."""
    last = F.max_by(F.struct(*[c for c in scores.columns if c not in ("transaction_id", "batch_id")]), "batch_id")
    return scores.groupBy("transaction_id").agg(last.alias("x")).select("transaction_id", "x.*")


def score_with_gaps(rows: DataFrame, artifact: Artifact) -> DataFrame:
    """Features from precomputed gaps, artifact codes and model probability."""
    hour = F.hour("transaction_time")
    feats = rows.withColumns({"hour": hour.cast("int"), "day_index": F.weekday("transaction_time").cast("int")}).withColumns(
        flag_columns(F.col("gap_micros"), hour)
    )
    coded = apply_vocabulary(feats, artifact.vocabulary)
    scored = fraud_probability(artifact.model, coded)
    return scored.withColumn("predicted_state", (F.col("fraud_probability") >= F.lit(artifact.threshold)).cast("int")).select(
        *OUTPUT_COLUMNS
    )


def run_incremental_scoring(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, artifact: Artifact, files_per_batch: int = 1
) -> DataFrame:
    """Score every uncommitted file of ``source_dir`` (raw transaction text) and return the latest score of each row."""
    raw = spark.readStream.schema(SCORING_RAW).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    used = raw.withColumn("transaction_time", parse_transaction_time(F.col("transaction_time"))).filter(
        F.col("transaction_time").isNotNull()
    ).select(*FRAUD_BASE_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/history/batch_id={batch_id}")
        schema = batch.schema.add("batch_id", IntegerType())
        history = batch.sparkSession.read.schema(schema).parquet(f"{target}/history")
        score_with_gaps(rows_to_score(history, batch_id), artifact).write.mode("overwrite").parquet(f"{target}/scores/batch_id={batch_id}")

    q = used.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return latest_scores(spark.read.parquet(f"{target}/scores")).select(*OUTPUT_COLUMNS)
