"""The jobs that write tables: what they write is read back and compared with the queries."""

import pytest
from cardlens.plans import profile
from cardlens.sources.versions import read_current
from tests.conftest import data_dir


def same_rows(a, b):
    assert a.columns == b.columns
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_profile_job_writes_all_parts(spark, tmp_path):
    data = data_dir("sf0.001")
    profile.run_profile_job(spark, data, str(tmp_path))
    same_rows(read_current(spark, f"{tmp_path}/dataset_profile"), profile.run_fraud_dataset_profile(spark, data))
    same_rows(read_current(spark, f"{tmp_path}/segment_rates"), profile.run_fraud_segment_rates(spark, data))
    same_rows(read_current(spark, f"{tmp_path}/rule_baseline"), profile.run_rule_baseline_metrics(spark, data))
    same_rows(read_current(spark, f"{tmp_path}/label_drift"), profile.run_temporal_label_drift(spark, data))
