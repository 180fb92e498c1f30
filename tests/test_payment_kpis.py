import pytest

from cardlens.plans import payment_kpis as pk
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (pk.run_global_auth_rate, pk.GLOBAL_AUTH_RATE_SQL),
    (pk.run_bank_auth_rate, pk.BANK_AUTH_RATE_SQL),
    (pk.run_decline_reason_pareto, pk.DECLINE_REASON_PARETO_SQL),
    (pk.run_decline_reason_cleaning_summary, pk.DECLINE_REASON_CLEANING_SUMMARY_SQL),
    (pk.run_daily_auth_rate_trend, pk.DAILY_AUTH_RATE_TREND_SQL),
    (pk.run_hourly_auth_rate, pk.HOURLY_AUTH_RATE_SQL),
    (pk.run_bank_performance_bucket_summary, pk.BANK_PERFORMANCE_BUCKET_SUMMARY_SQL),
    (pk.run_bank_hour_outage_alerts, pk.BANK_HOUR_OUTAGE_ALERTS_SQL),
    (pk.run_card_brand_profitability, pk.CARD_BRAND_PROFITABILITY_SQL),
    (pk.run_customer_segments, pk.CUSTOMER_SEGMENTS_SQL),
    (pk.run_cohort_failure_rate, pk.COHORT_FAILURE_RATE_SQL),
    (pk.run_high_maintenance_users, pk.HIGH_MAINTENANCE_USERS_SQL),
    (pk.run_weekend_activity_analysis, pk.WEEKEND_ACTIVITY_ANALYSIS_SQL),
    (pk.run_mart_payment_kpis, pk.MART_PAYMENT_KPIS_SQL),
    (pk.run_mart_bank_auth_performance, pk.MART_BANK_AUTH_PERFORMANCE_SQL),
    (pk.run_payment_kpis_by_dimension, pk.PAYMENT_KPIS_BY_DIMENSION_SQL),
    (pk.run_failed_value_by_status, pk.FAILED_VALUE_BY_STATUS_SQL),
    (pk.run_failed_value_by_day, pk.FAILED_VALUE_BY_DAY_SQL),
    (pk.run_failed_count_by_brand, pk.FAILED_COUNT_BY_BRAND_SQL),
    (pk.run_duplicate_transaction_ids, pk.DUPLICATE_TRANSACTION_IDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck_rows(d, sql))
