"""Retry queue, false retries and the consolidated attempts: against SQL on real tables, and on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from cardlens.plans import consolidation, retries
from cardlens.sources.versions import publish, read_current
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck_rows

PAYMENT = "transaction_id string, user_id long, payment_timestamp timestamp_ntz, amount decimal(18,2), issuer_bank string, card_brand string, interchange_fee decimal(18,4), payment_status string"
CODE = "decline_code string, decline_reason string, automatic_retry_allowed string, customer_action_required string, recommended_wait_min_minutes int, recommended_wait_max_minutes int"
NOON = dt.datetime(2025, 3, 1, 12)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (retries.run_retry_work_queue, retries.RETRY_WORK_QUEUE_SQL),
    (retries.run_false_retry_monitor, retries.FALSE_RETRY_MONITOR_SQL),
    (consolidation.run_consolidate_payment_sources, consolidation.CONSOLIDATED_PAYMENTS_SQL),
], ids=["queue", "monitor", "consolidation"])
def test_results_equal_the_sql(spark, name, job, sql):
    assert_same_rows(job(spark, data_dir(name)), duck_rows(data_dir(name), sql))


def attempts(spark, rows):
    """Made-up attempts: (id, minutes after noon, status) and optionally user and amount."""
    full = [(i, user[0] if user else 1, NOON + dt.timedelta(minutes=m), Decimal(user[1] if user else 5), "Bank", "Visa", None, s) for i, m, s, *user in rows]
    return spark.createDataFrame(full, PAYMENT)


def codes(spark):
    rows = [("51", "a", "true", "false", 60, 120), ("5", "b", "false", "true", None, None), ("91", "c", "True", "false", None, None)]
    return spark.createDataFrame(rows, CODE)


def test_states_of_the_queue_and_its_quarantine(spark):
    rows = [
        ("A", 0, "51: x"), ("A-RETRY", 10, "51: x"), ("B", 0, "51: x"), ("B-RETRY", 5, "00: Success"), ("C", 0, "91: x"), ("D", 0, "05: x"),
        ("E", 0, None), ("F", 0, "51: x", 1, 5), ("F-RETRY", 1, "51: x", 2, 5), ("G", 0, "no code"), ("H", 500, "51: x"), ("A", 0, "51: x"),
    ]
    state = lambda minutes: {x.intent_id: (x.attempts, x.queue_state) for x in retries.retry_work_queue(attempts(spark, rows), codes(spark), NOON + dt.timedelta(minutes=minutes))[0].collect()}
    assert state(69) == {"A": (2, "waiting"), "C": (1, "due")}
    assert state(70) == state(130) == {"A": (2, "due"), "C": (1, "due")}
    assert state(131) == {"A": (2, "expired"), "C": (1, "due")}
    assert state(0) == {"A": (1, "waiting"), "B": (1, "waiting"), "C": (1, "due"), "F": (1, "waiting")}  # as it stood at noon
    queue, quarantine = retries.retry_work_queue(attempts(spark, rows), codes(spark))
    assert {(x.intent_id, x.queue_state) for x in queue.collect()} == {("A", "expired"), ("C", "due"), ("H", "waiting")}
    assert [x.intent_id for x in quarantine.collect()] == ["F"]


def test_false_retries_ignore_repeated_rows(spark):
    rows = [("A", 0, "05: x"), ("A-RETRY", 1, "51: x"), ("A-RETRY-2", 2, "00: Success"), ("A-RETRY-3", 3, "05: x"), ("B", 0, None), ("B-RETRY", 1, "00: Success")]
    want = [("2025-03", 3, 2, 66.67, Decimal("10.00"), 1)]
    assert [tuple(x) for x in retries.false_retries(attempts(spark, rows), codes(spark)).collect()] == want
    assert [tuple(x) for x in retries.false_retries(attempts(spark, rows * 3), codes(spark)).collect()] == want
    assert retries.false_retries(attempts(spark, []), codes(spark)).count() == 0


def test_the_canonical_source_wins_and_either_may_be_missing(spark, tmp_path):
    canonical, legacy = attempts(spark, [("A", 0, "51: x"), ("A", 1, "05: x")]), attempts(spark, [("A", 9, "00: Success"), ("B", 0, "51: x"), ("B", 0, "91: x")])
    rows = lambda *sources: {(x.transaction_id, x.payment_status, x.source) for x in consolidation.consolidate_payments(*sources).collect()}
    assert rows(canonical, legacy) == {("A", "05: x", "canonical"), ("B", "91: x", "legacy")}
    assert rows(canonical, None) == {("A", "05: x", "canonical")} and rows(None, legacy) == {("A", "00: Success", "legacy"), ("B", "91: x", "legacy")}
    with pytest.raises(FileNotFoundError, match="payments.parquet nor .*legacy_payments.parquet"):
        consolidation.load_payments(spark, str(tmp_path))
    exported = spark.read.parquet(f"{data_dir('sf0.001')}/legacy_payments.parquet")
    exported.write.parquet(f"{tmp_path}/legacy_payments.parquet")
    first = consolidation.run_consolidation_job(spark, str(tmp_path), f"{tmp_path}/out")
    again = consolidation.run_consolidation_job(spark, str(tmp_path), f"{tmp_path}/out")
    assert first.exceptAll(again).count() == 0 and first.count() == again.count() == read_current(spark, f"{tmp_path}/out/attempts").count()
    assert {x.source for x in first.select("source").distinct().collect()} == {"legacy"}
    assert read_current(spark, f"{tmp_path}/out/quarantine").count() > 0
    assert consolidation.load_payments(spark, str(tmp_path)).columns == canonical.columns


def test_readers_see_the_last_complete_version(spark, tmp_path):
    target = f"{tmp_path}/table"
    publish(spark.range(3), target)
    publish(read_current(spark, target).where("id > 0"), target)  # it may read what it replaces
    (tmp_path / "table" / "v000000009-stopped").mkdir()
    assert sorted(x.id for x in read_current(spark, target).collect()) == [1, 2]
    publish(spark.range(1), target)
    assert read_current(spark, target).count() == 1
    with pytest.raises(FileNotFoundError):
        read_current(spark, f"{tmp_path}/other")
