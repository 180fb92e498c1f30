import pytest

from cardlens.plans import risk
from cardlens.sources import fraud
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (fraud.run_ingest_fraud_transactions, fraud.INGEST_FRAUD_TRANSACTIONS_SQL),
    (risk.run_fraud_feature_table, risk.FRAUD_FEATURE_TABLE_SQL),
    (risk.run_rule_risk_score, risk.RULE_RISK_SCORE_SQL),
    (risk.run_capacity_review_queue, risk.CAPACITY_REVIEW_QUEUE_SQL),
    (risk.run_chronological_split, risk.CHRONOLOGICAL_SPLIT_SQL),
    (risk.run_category_vocabulary, risk.CATEGORY_VOCABULARY_SQL),
    (risk.run_review_threshold, risk.REVIEW_THRESHOLD_SQL),
    (risk.run_ranking_metrics, risk.RANKING_METRICS_SQL),
    (risk.run_velocity_sub_analysis, risk.VELOCITY_SUB_ANALYSIS_SQL),
    (risk.run_split_summary, risk.SPLIT_SUMMARY_SQL),
    (risk.run_review_mix, risk.REVIEW_MIX_SQL),
    (risk.run_amount_score_by_segment, risk.AMOUNT_SCORE_BY_SEGMENT_SQL),
    (risk.run_flag_rate_lift, risk.FLAG_RATE_LIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck_rows(d, sql))
