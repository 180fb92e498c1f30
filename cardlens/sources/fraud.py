"""Labelled and unlabelled card transactions: day-first time parsing, column and label
checks, quarantine of unparsable times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.session import scratch_folder
from cardlens.sources.schemas import FRAUD_BASE_COLUMNS
from cardlens.sources.tables import read_source, read_table, require_columns, table_path
from cardlens.sources.versions import publish

# Day-first text dd/MM/yyyy HH:mm with optional :ss, or ISO text yyyy-MM-dd HH:mm:ss.
TIME_TEXT = r"^([0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}(:[0-9]{2})?|[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\z"


class LabelError(ValueError):
    """A training label is not 0 or 1."""


def parse_transaction_time(c):
    """'dd/MM/yyyy HH:mm', 'dd/MM/yyyy HH:mm:ss' (day first) or 'yyyy-MM-dd HH:mm:ss' as a
    valid calendar time; NULL for anything else (no trimming).

    A text is matched once; its parts then lie at fixed places."""
    day_first = F.substring(c, 3, 1) == "/"

    def date_part(place, iso_place, length):
        return F.when(day_first, F.substring(c, place, length)).otherwise(F.substring(c, iso_place, length)).cast("int")

    second = F.coalesce(F.nullif(F.substring(c, 18, 2), F.lit("")), F.lit("0"))
    made = F.try_make_timestamp_ntz(
        date_part(7, 1, 4), date_part(4, 6, 2), date_part(1, 9, 2),
        F.substring(c, 12, 2).cast("int"), F.substring(c, 15, 2).cast("int"), second.cast("decimal(8,6)"),
    )
    return F.when(c.rlike(TIME_TEXT) & (second.cast("int") < 60), made)


def typed_transactions(raw: DataFrame, labelled: bool = True) -> tuple[DataFrame, DataFrame]:
    """Return ``(used, quarantine)``: used rows with transaction_time as a timestamp (repeats
    kept), and the rows whose time text does not parse, with the raw text."""
    required = FRAUD_BASE_COLUMNS + (["is_fraud"] if labelled else [])
    require_columns(raw, required, "transactions")
    parsed = raw.withColumn("_t", parse_transaction_time(F.col("transaction_time")))
    cols = [
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        F.col("_t").alias("transaction_time"),
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.col("user_id").cast("bigint").alias("user_id"),
        "device_type",
        "merchant_category",
        "ip_country",
        "entry_mode",
    ]
    if labelled:
        cols.append(F.col("is_fraud").cast("int").alias("is_fraud"))
    used = parsed.filter(F.col("_t").isNotNull()).select(cols)
    quarantine = parsed.filter(F.col("_t").isNull()).drop("_t").withColumn("reason", F.lit("unparsable_transaction_time"))
    return used, quarantine


def check_labels(df: DataFrame) -> None:
    """Fail when any training label is not 0 or 1; give it all rows, also those whose time does not parse."""
    bad = df.filter(~F.coalesce(F.col("is_fraud").isin(0, 1), F.lit(False))).count()
    if bad:
        raise LabelError(f"{bad} rows have is_fraud other than 0 or 1")


def ingest_fraud_transactions(
    spark: SparkSession, source: str, target: str, quarantine_target: str, labelled: bool = True
) -> DataFrame:
    """Read a transaction file, parse times, check labels, write the typed table and the quarantine."""
    raw = read_source(spark, source)
    used, quarantine = typed_transactions(raw, labelled)
    if labelled:
        check_labels(raw)
    publish(quarantine, quarantine_target)
    return publish(used, target)


def load_transactions(spark: SparkSession, data_dir: str, name: str = "fraud_transactions") -> DataFrame:
    """The used (time-parsed) rows of a transaction table in ``data_dir``."""
    return typed_transactions(read_table(spark, data_dir, name), labelled=(name == "fraud_transactions"))[0]


# Used rows of the labelled table; the time filter mirrors parse_transaction_time.
USED_TRANSACTIONS_SQL = """
select transaction_id,
       case when regexp_full_match(transaction_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}(:[0-9]{2})?')
              then try_strptime(transaction_time, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M'])
            when regexp_full_match(transaction_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              then try_strptime(transaction_time, '%Y-%m-%d %H:%M:%S') end as transaction_time,
       amount, user_id, device_type, merchant_category, ip_country, entry_mode, is_fraud
from fraud_transactions
"""

INGEST_FRAUD_TRANSACTIONS_SQL = "select * from (" + USED_TRANSACTIONS_SQL + ") where transaction_time is not null"


def run_ingest_fraud_transactions(spark, data_dir):
    folder = scratch_folder(spark, "transactions")
    source = table_path(data_dir, "fraud_transactions")
    return ingest_fraud_transactions(spark, source, f"{folder}/transactions", f"{folder}/quarantine")
