import math

import pytest

from cardlens.plans import profile, risk
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (profile.run_fraud_segment_rates, profile.FRAUD_SEGMENT_RATES_SQL),
    (profile.run_rule_baseline_metrics, profile.RULE_BASELINE_METRICS_SQL),
    (profile.run_null_cell_counts, profile.NULL_CELL_COUNTS_SQL),
]

DRIFT_SQL = risk._SPLIT_CTE + """
, d as (select *, row_number() over (order by transaction_time, transaction_id) <= floor(0.7 * n) as dev from sp)
select count(*) filter (where dev)::bigint as development_rows,
       round(avg(is_fraud::double) filter (where dev), 6) as development_fraud_rate,
       count(*) filter (where not dev)::bigint as holdout_rows,
       round(avg(is_fraud::double) filter (where not dev), 6) as holdout_fraud_rate
from d
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck_rows(d, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_same_rows(profile.run_temporal_label_drift(spark, d), duck_rows(d, DRIFT_SQL), abs_tol=1e-6)


def test_dataset_profile_identities(spark):
    d = data_dir("odd")
    p = profile.run_fraud_dataset_profile(spark, d).collect()[0]
    _, rows = duck_rows(d, "select count(*), count(*) filter (where is_fraud = 1) from fraud_transactions")
    assert p.rows == rows[0][0] and p.fraud_rows == rows[0][1]
    nulls = sum(r.null_cells for r in profile.run_null_cell_counts(spark, d).collect())
    assert p.null_cells == nulls
    _, dup = duck_rows(d, "select count(*) from (select transaction_id from fraud_transactions group by 1 having count(*) > 1)")
    assert p.duplicate_ids == dup[0][0]
    assert p.first_time <= p.last_time and p.unparsed_time_rows >= 0


def test_weekly_calibration_hits_target(spark):
    d = data_dir("sf0.01")
    rows = profile.run_weekly_label_calibration(spark, d).collect()
    assert rows
    for r in rows:
        assert -10.0 <= r.offset <= 2.0
        assert math.isclose(r.mean_probability, 0.05, abs_tol=1e-9) or r.offset in (-10.0, 2.0)


def test_dataset_preserved_detects_a_changed_value(spark):
    raw = profile._raw(spark, data_dir("sf0.001"))
    relabelled = raw.withColumn("is_fraud", 1 - raw["is_fraud"])
    assert profile.dataset_preserved(raw, relabelled).collect()[0].preserved
    from pyspark.sql import functions as F

    changed = raw.withColumn("amount", F.when(F.col("transaction_id") == raw.first().transaction_id, F.col("amount") + 1).otherwise(F.col("amount")))
    r = profile.dataset_preserved(raw, changed).collect()[0]
    assert not r.preserved and r.missing_rows >= 1 and r.extra_rows >= 1


def test_the_cut_of_the_label_drift_is_exact(spark):
    rows = spark.range(90).selectExpr("timestamp_ntz '2025-01-06 00:00:00' as transaction_time", "id as transaction_id", "cast(id % 2 as int) as is_fraud")
    assert tuple(profile.temporal_label_drift(rows).first()) == (63, 0.492063, 27, 0.518519)
