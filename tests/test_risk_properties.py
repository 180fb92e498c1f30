from pyspark.sql import functions as F

from cardlens.plans import risk
from cardlens.sources.fraud import load_transactions
from tests.conftest import data_dir


def test_stratified_split_holds_label_rate(spark):
    tx = load_transactions(spark, data_dir("sf0.01"))
    out = risk.stratified_split(tx)
    assert out.count() == tx.count()
    parts = {r.split: r for r in out.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg("is_fraud").alias("rate")).collect()}
    counts = {r.is_fraud: r["count"] for r in tx.groupBy("is_fraud").count().collect()}
    for c, n_c in counts.items():
        got = {r.split: r["count"] for r in out.filter(F.col("is_fraud") == c).groupBy("split").count().collect()}
        assert got["train"] == int(n_c * 0.6) and got["calibration"] == int(n_c * 0.8) - int(n_c * 0.6)
    overall = counts.get(1, 0) / sum(counts.values())
    for p in parts.values():
        assert abs(p.rate - overall) < 0.01


def test_approx_threshold_rank_error(spark):
    tx = load_transactions(spark, data_dir("sf0.01"))
    r = risk.approx_review_threshold(tx, 0.10).collect()[0]
    scores = sorted(x.rule_score for x in risk.scored_by_rule(tx).select("rule_score").collect())
    n = len(scores)
    target = 0.9 * n
    below = sum(1 for s in scores if s < r.threshold)
    at_or_below = sum(1 for s in scores if s <= r.threshold)
    assert below - 0.001 * n <= target <= at_or_below + 0.001 * n
    assert abs(r.share_at_or_above - sum(1 for s in scores if s >= r.threshold) / n) < 1e-12


def test_queue_flags_the_top_share(spark):
    tx = load_transactions(spark, data_dir("odd"))
    q = risk.capacity_review_queue(tx, 0.10)
    n = q.count()
    flagged = q.filter(F.col("risk_flag") == 1).count()
    assert flagged == sum(1 for k in range(1, n + 1) if k / n > 0.9)
    low = q.filter(F.col("risk_flag") == 1).agg(F.min("risk_score")).collect()[0][0]
    high = q.filter(F.col("risk_flag") == 0).agg(F.max("risk_score")).collect()[0][0]
    assert low >= high
