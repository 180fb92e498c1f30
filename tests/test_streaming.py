import tempfile

import pytest

from cardlens.plans.payment_kpis import MART_PAYMENT_KPIS_SQL, daily_kpi_columns, mart_payment_kpis
from cardlens.sources.tables import read_table
from cardlens.streaming.daily_kpis import daily_counts, run_daily_kpis_stream
from cardlens.streaming.upsert import (
    PAYMENTS_UPSERT_MERGE_SQL,
    current_table,
    latest_per_transaction,
    merge_batch,
    run_upsert_stream,
)
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_winner_rule_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_same_rows(latest_per_transaction(read_table(spark, d, "payments")), duck_rows(d, PAYMENTS_UPSERT_MERGE_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_fold_matches_mart_sql(spark, folder):
    d = data_dir(folder)
    assert_same_rows(daily_kpi_columns(daily_counts(read_table(spark, d, "payments"))), duck_rows(d, MART_PAYMENT_KPIS_SQL))


def test_upsert_in_any_order_and_replayed_holds_one_row_per_id(spark):
    pay = read_table(spark, data_dir("odd"), "payments")
    run = tempfile.mkdtemp(prefix="upsert-order-")
    parts = pay.randomSplit([0.3, 0.3, 0.4], seed=5)
    want = sorted(map(str, latest_per_transaction(pay).collect()))
    for name, order in (("a", parts), ("b", parts[::-1])):
        for part in order:
            part.coalesce(1).write.mode("append").parquet(f"{run}/{name}")
        target = f"{run}/target-{name}"
        assert sorted(map(str, run_upsert_stream(spark, f"{run}/{name}", target, f"{run}/first-{name}", buckets=5).collect())) == want
        # Without its checkpoint the stream sends every batch again.
        assert sorted(map(str, run_upsert_stream(spark, f"{run}/{name}", target, f"{run}/again-{name}").collect())) == want


def test_upsert_rewrites_only_the_buckets_of_a_batch(spark):
    pay = read_table(spark, data_dir("sf0.001"), "payments")
    target = tempfile.mkdtemp(prefix="upsert-buckets-")
    assert current_table(spark, target).count() == 0
    merge_batch(pay, target, buckets=8)
    before = set(current_table(spark, target).inputFiles())
    merge_batch(pay.limit(0), target)
    merge_batch(pay.limit(1), target)
    assert len(before) == 8 and len(before & set(current_table(spark, target).inputFiles())) == 7


def test_streams_resume_after_a_stop(spark):
    pay = read_table(spark, data_dir("sf0.001"), "payments")
    run = tempfile.mkdtemp(prefix="resumed-")
    # The first run sees half of the files, the second one continues from the same checkpoints.
    for part in pay.randomSplit([0.5, 0.5], seed=2):
        part.repartition(2).write.mode("append").parquet(f"{run}/source")
        table = run_upsert_stream(spark, f"{run}/source", f"{run}/table", f"{run}/table-checkpoint", buckets=4)
        kpis = run_daily_kpis_stream(spark, f"{run}/source", f"{run}/kpis", f"{run}/kpis-checkpoint")
    for got, want in ((table, latest_per_transaction(pay)), (kpis, mart_payment_kpis(pay))):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
