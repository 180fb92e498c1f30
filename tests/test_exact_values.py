"""Rules at their edges: large counts, time zones, zero amounts, faulty labels and codes, line ends in ids and times."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlens.functions.numeric import pct_rounded
from cardlens.functions.payments import clock_hour, intent_id
from cardlens.plans.payment_kpis import card_brand_profitability
from cardlens.plans.risk import feature_table
from cardlens.sources.versions import read_current
from cardlens.sources.fraud import LabelError, ingest_fraud_transactions, parse_transaction_time
from cardlens.streaming.scoring import latest_scores, rows_to_score

TRANSACTION = "transaction_id long, transaction_time {}, amount decimal(18,2), user_id long, device_type string, merchant_category string, ip_country string, entry_mode string"


def test_rates_of_counts_beyond_double_precision(spark):
    row = spark.range(1).select(pct_rounded(F.lit(912065467971), F.lit(1888789132617), 2).alias("x"), pct_rounded(F.lit(1), F.lit(0), 2).alias("none")).first()
    assert tuple(row) == (48.29, None)


def test_clock_hours_do_not_follow_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # clocks there skip the hour from two to three on this day
        times = spark.sql("select explode(array(timestamp_ntz'2024-03-10 02:30:15.25', timestamp_ntz'2024-03-10 03:30:00')) as t")
        assert [x.h for x in times.select(clock_hour("t").alias("h")).collect()] == [dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 3, 10, 3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_brand_without_value_has_no_margin(spark):
    paid = spark.createDataFrame([("Visa", Decimal("0.00"), "00: Success")], "card_brand string, amount decimal(18,2), payment_status string")
    assert card_brand_profitability(paid).first().Margin_Pct is None


def test_a_line_end_is_part_of_an_id_or_time(spark):
    row = spark.createDataFrame([("TXN-1-RETRY\n", "01/02/2025 10:00\n")], "a string, b string").select(intent_id("a"), parse_transaction_time(F.col("b"))).first()
    assert tuple(row) == ("TXN-1-RETRY\n", None)


def test_labels_are_checked_in_rows_without_a_time_too(spark, tmp_path):
    rows = [(1, "01/02/2025 10:00", Decimal(1), 1, "m", "g", "US", "Chip", 1), (2, "no time", Decimal(1), 1, "m", "g", "US", "Chip", 7)]
    source, target, quarantine = (str(tmp_path / x) for x in ("source", "target", "quarantine"))
    frame = spark.createDataFrame(rows, TRANSACTION.format("string") + ", is_fraud int")
    frame.write.parquet(source)
    with pytest.raises(LabelError):
        ingest_fraud_transactions(spark, source, target, quarantine)
    frame.where("is_fraud = 1 or transaction_id = 2").withColumn("is_fraud", F.lit(0)).write.mode("overwrite").parquet(source)
    assert ingest_fraud_transactions(spark, source, target, quarantine).count() == 1 and read_current(spark, quarantine).count() == 1


@pytest.mark.parametrize("seed", [1, 2])
def test_gaps_end_the_same_for_every_split_and_with_a_replay(spark, seed):
    rng, start = random.Random(seed), dt.datetime(2025, 2, 1)
    rows = [(i, start + dt.timedelta(seconds=rng.randrange(90_000)), Decimal(5), rng.choice([1, 1, 1, 2, 3]), "m", "g", "US", "Chip") for i in range(120)]
    whole = spark.createDataFrame(rows, TRANSACTION.format("timestamp_ntz"))
    history = whole.withColumn("batch_id", F.pmod(F.xxhash64("transaction_id", F.lit(seed)), F.lit(3)).cast("int")).persist()
    batches = [rows_to_score(history, n).withColumn("batch_id", F.lit(n)) for n in (0, 1, 1, 2)]
    del batches[1]  # a replayed batch takes the place of its first run
    scored = latest_scores(batches[0].unionByName(batches[1]).unionByName(batches[2]))
    got = {x.transaction_id: x.inter_txn_minutes for x in scored.collect()}
    assert got == {x.transaction_id: x.inter_txn_minutes for x in feature_table(whole).collect()} and min(got.values()) >= 0
