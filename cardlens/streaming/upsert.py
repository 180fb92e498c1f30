"""Upsert of payment attempts into a table holding one current row per transaction_id.

The winning row of an id is the greatest by (payment_timestamp, payment_status, amount,
user_id, issuer_bank, card_brand, interchange_fee), NULL lowest. Taking that maximum is
associative, commutative and idempotent, so batch order, batch split and replays cannot
change the result.

The table lies in buckets by a hash of transaction_id. A micro-batch merges its rows with the
buckets they fall in, writes those buckets anew to a folder of its own under ``<target>/rows``
and then publishes a new list of the folders in use under ``<target>/buckets``. Readers follow
the newest complete list, so they never meet a half-merged batch, and a batch that stopped
halfway is simply merged again. Folders that the list no longer names are the owner's to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.sources.schemas import PAYMENT_COLUMNS, PAYMENTS
from cardlens.sources.versions import current_version, publish

# Order of comparison for the winning row after the key.
WINNER_ORDER = ["payment_timestamp", "payment_status", "amount", "user_id", "issuer_bank", "card_brand", "interchange_fee"]


def latest_per_transaction(df: DataFrame, *within: str) -> DataFrame:
    """One row per transaction_id: the greatest row in WINNER_ORDER (NULL lowest).

    ``within`` names columns that follow from the id and are kept; rows dealt out by them are not shuffled again."""
    w = F.max(F.struct(*[F.col(c) for c in WINNER_ORDER])).alias("w")
    agg = df.groupBy(*within, "transaction_id").agg(w)
    return agg.select("transaction_id", *within, *[F.col(f"w.{c}").alias(c) for c in WINNER_ORDER]).select(*PAYMENT_COLUMNS, *within)


def _buckets_in_use(spark: SparkSession, target: str) -> tuple[dict[int, str], int | None]:
    """The folder of each bucket that has rows, and how many buckets the table is dealt to (None before its first batch)."""
    path = current_version(spark, f"{target}/buckets")
    listed = spark.read.parquet(path).collect() if path else []  # one row per bucket
    return {r.bucket: r.path for r in listed}, listed[0].dealt_to if listed else None


def merge_batch(batch: DataFrame, target: str, buckets: int = 64) -> None:
    """Merge ``batch`` into the table at ``target``. ``buckets`` counts for a new table only: choose it so that a bucket
    fits one task. Only the buckets that the batch has ids of are read and written."""
    spark = batch.sparkSession
    in_use, dealt_to = _buckets_in_use(spark, target)
    dealt_to = dealt_to or buckets
    bucket = F.pmod(F.xxhash64("transaction_id"), F.lit(dealt_to)).cast("int")
    touched = [r[0] for r in batch.select(bucket).distinct().collect()]  # one row per bucket
    if not touched:
        return
    earlier = [in_use[b] for b in touched if b in in_use]
    rows = batch.select(*PAYMENT_COLUMNS)
    if earlier:
        rows = rows.unionByName(spark.read.schema(PAYMENTS).parquet(*earlier))
    folder = f"{target}/rows/{uuid.uuid4().hex}"
    dealt = rows.withColumn("bucket", bucket).repartition("bucket")
    latest_per_transaction(dealt, "bucket").write.partitionBy("bucket").parquet(folder)
    in_use |= {b: f"{folder}/bucket={b}" for b in touched}
    listed = [(b, path, dealt_to) for b, path in sorted(in_use.items())]
    publish(spark.createDataFrame(listed, "bucket int, path string, dealt_to int").coalesce(1), f"{target}/buckets")


def run_upsert_stream(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, files_per_batch: int = 1, buckets: int = 64
) -> DataFrame:
    """Process every file of ``source_dir`` not yet committed, then return the current table."""
    stream = spark.readStream.schema(PAYMENTS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    q = (
        stream.writeStream.foreachBatch(lambda batch, _: merge_batch(batch, target, buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return current_table(spark, target)


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """The table as the last complete batch left it: one row per transaction_id."""
    in_use, _ = _buckets_in_use(spark, target)
    return spark.read.schema(PAYMENTS).parquet(*in_use.values()) if in_use else spark.createDataFrame([], PAYMENTS)


PAYMENTS_UPSERT_MERGE_SQL = """
select transaction_id, user_id, payment_timestamp, amount, issuer_bank, card_brand, interchange_fee, payment_status
from (select *, row_number() over (
        partition by transaction_id
        order by payment_timestamp desc nulls last, payment_status desc nulls last, amount desc nulls last,
                 user_id desc nulls last, issuer_bank desc nulls last, card_brand desc nulls last,
                 interchange_fee desc nulls last) as rn
      from payments)
where rn = 1
"""
