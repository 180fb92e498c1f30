"""Physical-plan properties that matter at scale."""

import re

import pytest

from cardlens.plans import payment_kpis, risk
from tests.conftest import data_dir


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def cached_plans(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [payment_kpis.run_customer_segments, risk.run_capacity_review_queue, risk.run_chronological_split],
    ids=lambda f: f.__name__,
)
def test_whole_table_orders_never_use_one_partition(spark, job):
    df = job(spark, data_dir("sf0.01"))
    plan = executed_plan(df) + cached_plans(df)
    # Range partitioning does the ordering; the only single-partition step allowed is the
    # running sum over one row per partition, which happens before the plan (collected).
    assert "SinglePartition" not in plan
    assert "rangepartitioning" in plan.lower()


@pytest.mark.parametrize("job", [risk.run_review_mix, risk.run_flag_rate_lift, risk.run_velocity_sub_analysis, risk.run_split_summary],
                         ids=lambda f: f.__name__)
def test_reports_of_the_queue_sort_no_rows(spark, job):
    df = job(spark, data_dir("sf0.01"))
    assert "rangepartitioning" not in (executed_plan(df) + cached_plans(df)).lower()


def test_fee_dimension_is_broadcast(spark):
    plan = executed_plan(payment_kpis.run_card_brand_profitability(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan


def test_bank_mart_reads_attempts_once(spark):
    plan = executed_plan(payment_kpis.run_mart_bank_auth_performance(spark, data_dir("sf0.01")))
    final = plan.split("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet", final)) == 1


def test_scan_reads_only_needed_columns(spark):
    plan = executed_plan(payment_kpis.run_bank_auth_rate(spark, data_dir("sf0.01")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["issuer_bank", "payment_status"]


def test_success_filter_is_pushed_to_parquet(spark):
    plan = executed_plan(payment_kpis.run_card_brand_profitability(spark, data_dir("sf0.01")))
    assert "EqualTo(payment_status,00: Success)" in plan
