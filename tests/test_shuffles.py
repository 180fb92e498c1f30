"""Aggregates that sort do so after the shuffle, on a share of the ids at a time, and rows are shuffled once."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardlens.plans import risk
from cardlens.sources.schemas import CATEGORY_COLUMNS, PAYMENTS
from cardlens.streaming import upsert


def attempts(spark):
    at = dt.datetime(2025, 1, 6)
    rows = {"transaction_id": "a", "user_id": 1, "payment_timestamp": at, "amount": Decimal(1), "payment_status": "00: Success"}
    return spark.createDataFrame([tuple(rows.get(f.name) for f in PAYMENTS.fields)], PAYMENTS)


def assert_sorted_after_one_shuffle(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    above, *below = plan.split("Exchange ")
    assert "SortAggregate" in above and len(below) == 1 and "SortAggregate" not in below[0], plan


def test_a_merge_shuffles_its_rows_once(spark, tmp_path, monkeypatch):
    seen = []
    kept = upsert.latest_per_transaction
    monkeypatch.setattr(upsert, "latest_per_transaction", lambda *args: seen.append(kept(*args)) or seen[0])
    upsert.merge_batch(attempts(spark), str(tmp_path))
    assert_sorted_after_one_shuffle(seen[0])
    assert upsert.current_table(spark, str(tmp_path)).count() == 1


def test_rows_of_a_common_category_are_not_gathered_to_be_coded(spark):
    rows = spark.range(50).select("id", *[F.lit("Web").alias(c) for c in CATEGORY_COLUMNS])
    coded = risk.apply_vocabulary(rows, risk.category_vocabulary(rows).persist())
    assert "SortMergeJoin" not in coded._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in coded.select(*[c + "_code" for c in CATEGORY_COLUMNS]).distinct().collect()] == [(0,) * len(CATEGORY_COLUMNS)]
