"""Profile of the labelled transaction table: prevalence by segment, the single-rule
baseline, label drift over time, empty cells, the one-row dataset profile and the weekly
label calibration."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.numeric import ratio_rounded
from cardlens.operators.ranking import global_positions
from cardlens.operators.scalars import with_scalars
from cardlens.plans.risk import scored_by_rule
from cardlens.session import scratch_folder, ship_package
from cardlens.sources.fraud import load_transactions, typed_transactions
from cardlens.sources.schemas import CATEGORY_COLUMNS
from cardlens.sources.tables import read_table
from cardlens.sources.versions import publish, read_current

# Rule baseline: keyed entry at these merchant categories.
RULE_ENTRY_MODE = "Manual_Keyed"
RULE_CATEGORIES = ("Digital Goods", "Travel")
DEVELOPMENT_SHARE = Fraction(7, 10)
TARGET_RATE = 0.05
OFFSET_LOW, OFFSET_HIGH, HALVINGS = -10.0, 2.0, 80


def fraud_segment_rates(raw: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Rows, fraud rows and fraud rate (6 dp) per stored value of each categorical column."""
    stacked = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("kv"),
        "is_fraud",
    ).select("kv.column_name", "kv.value", "is_fraud")
    agg = stacked.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud") == 1).alias("fraud_transactions")
    )
    return agg.withColumn("fraud_rate", ratio_rounded(F.col("fraud_transactions"), F.col("transactions"), 6))


def rule_baseline_metrics(raw: DataFrame) -> DataFrame:
    """Flagged rows, precision and recall (6 dp) of keyed entry at digital-goods or travel merchants."""
    flagged = F.coalesce((F.col("entry_mode") == RULE_ENTRY_MODE) & F.col("merchant_category").isin(*RULE_CATEGORIES), F.lit(False))
    agg = raw.agg(
        F.count_if(flagged).alias("flagged_transactions"),
        F.count_if(flagged & (F.col("is_fraud") == 1)).alias("hit"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud"),
    )
    return agg.select(
        "flagged_transactions",
        ratio_rounded(F.col("hit"), F.col("flagged_transactions"), 6).alias("precision"),
        ratio_rounded(F.col("hit"), F.col("fraud"), 6).alias("recall"),
    )


def temporal_label_drift(transactions: DataFrame, share: Fraction = DEVELOPMENT_SHARE) -> DataFrame:
    """Label rate (6 dp) of the first floor(share n) rows in (time, id) order against the rest."""
    ranked, n = global_positions(transactions.select("transaction_time", "transaction_id", "is_fraud"),
                                 [F.col("transaction_time").asc(), F.col("transaction_id").asc()], "_pos")
    cut = int(n * share)  # exact, as the share is a fraction: a double would lose the last row of 90 at 0.7
    dev = F.col("_pos") <= cut
    agg = ranked.agg(
        F.count_if(dev).alias("development_rows"),
        F.count_if(dev & (F.col("is_fraud") == 1)).alias("dev_fraud"),
        F.count_if(~dev).alias("holdout_rows"),
        F.count_if(~dev & (F.col("is_fraud") == 1)).alias("hold_fraud"),
    )
    return agg.select(
        "development_rows",
        ratio_rounded(F.col("dev_fraud"), F.col("development_rows"), 6).alias("development_fraud_rate"),
        "holdout_rows",
        ratio_rounded(F.col("hold_fraud"), F.col("holdout_rows"), 6).alias("holdout_fraud_rate"),
    )


def null_cell_counts(raw: DataFrame) -> DataFrame:
    """NULL cells per column, in table order, with the row count (one aggregation pass)."""
    cols = raw.columns
    agg = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = agg.select(
        F.posexplode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_cells")) for i, c in enumerate(cols)])),
        "_rows",
    )
    return stacked.orderBy("pos").select("col.column_name", "col.null_cells", F.col("_rows").alias("rows"))


def fraud_dataset_profile(raw: DataFrame) -> DataFrame:
    """One-row profile: size, unparsed times, repeated ids, NULL cells, prevalence, rapid
    low-value rate and time range."""
    used, _ = typed_transactions(raw, labelled=True)
    any_null = sum((F.col(c).isNull().cast("long") for c in raw.columns), F.lit(0).cast("long"))
    base = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(any_null).alias("null_cells"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"),
    )
    unparsed = with_scalars(raw.agg(F.count(F.lit(1)).alias("_all")), used.agg(F.count(F.lit(1)).alias("_used"))).select(
        (F.col("_all") - F.col("_used")).alias("unparsed_time_rows")
    )
    dups = raw.groupBy("transaction_id").count().filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("duplicate_ids"))
    feats = scored_by_rule(used)
    rapid = feats.agg(
        F.count_if(F.col("rapid_low_value") == 1).alias("rapid_low_value_rows"),
        F.count_if((F.col("rapid_low_value") == 1) & (F.col("is_fraud") == 1)).alias("_rapid_fraud"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )
    j = with_scalars(base, unparsed, dups, rapid)
    return j.select(
        "rows",
        "unparsed_time_rows",
        "duplicate_ids",
        F.col("null_cells").cast("bigint").alias("null_cells"),
        "fraud_rows",
        ratio_rounded(F.col("fraud_rows"), F.col("rows"), 6).alias("fraud_rate"),
        "rapid_low_value_rows",
        ratio_rounded(F.col("_rapid_fraud"), F.col("rapid_low_value_rows"), 6).alias("rapid_low_value_fraud_rate"),
        "first_time",
        "last_time",
    )


def _solve_week(pdf: pd.DataFrame) -> pd.DataFrame:
    """Bisection for one week's offset over its (score, rows) histogram."""
    s = pdf["s"].to_numpy(dtype=float)
    w = pdf["rows"].to_numpy(dtype=float)
    total = w.sum()

    def mean_prob(b):
        x = np.clip(s + b, -30.0, 30.0)
        return float((w / (1.0 + np.exp(-x))).sum() / total)

    lo, hi = OFFSET_LOW, OFFSET_HIGH
    for _ in range(HALVINGS):
        mid = (lo + hi) / 2.0
        if mean_prob(mid) < TARGET_RATE:
            lo = mid
        else:
            hi = mid
    b = (lo + hi) / 2.0
    return pd.DataFrame(
        {"week_start": [pdf["week_start"].iloc[0]], "offset": [b], "rows": [int(total)], "mean_probability": [mean_prob(b)]}
    )


def weekly_label_calibration(transactions: DataFrame) -> DataFrame:
    """Per Monday-start week, the offset b with mean sigma(rule_score/100 + b) = 5 %.

    The rule score takes at most 2^7 values, so each week is reduced to a histogram of at
    most 128 (score, rows) pairs by a distributed aggregate before the per-week bisection
    runs in pandas; no week's raw rows are gathered anywhere.
    """
    ship_package(transactions.sparkSession)
    scored = scored_by_rule(transactions)
    hist = scored.groupBy(
        F.to_date(F.date_trunc("week", "transaction_time")).alias("week_start"),
        (F.col("rule_score").cast("double") / 100.0).alias("s"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    return hist.groupBy("week_start").applyInPandas(
        _solve_week, "week_start date, offset double, rows bigint, mean_probability double"
    )


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraud_transactions")


def run_profile_job(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the dataset profile with its segment, rule and drift parts as tables in ``output_dir``, in place of those of an earlier run."""
    raw = _raw(spark, data_dir)
    parts = {
        "dataset_profile": fraud_dataset_profile(raw),
        "segment_rates": fraud_segment_rates(raw),
        "rule_baseline": rule_baseline_metrics(raw),
        "label_drift": temporal_label_drift(load_transactions(spark, data_dir)),
    }
    for name, part in parts.items():
        publish(part, f"{output_dir}/{name}")


def run_fraud_segment_rates(spark, data_dir):
    return fraud_segment_rates(_raw(spark, data_dir))


def run_rule_baseline_metrics(spark, data_dir):
    return rule_baseline_metrics(_raw(spark, data_dir))


def run_temporal_label_drift(spark, data_dir):
    return temporal_label_drift(load_transactions(spark, data_dir))


def run_null_cell_counts(spark, data_dir):
    return null_cell_counts(_raw(spark, data_dir))


def run_fraud_dataset_profile(spark, data_dir):
    folder = scratch_folder(spark, "profile")
    run_profile_job(spark, data_dir, folder)
    return read_current(spark, f"{folder}/dataset_profile")


def run_weekly_label_calibration(spark, data_dir):
    return weekly_label_calibration(load_transactions(spark, data_dir))


FRAUD_SEGMENT_RATES_SQL = """
with s as (select 'device_type' as column_name, device_type as value, is_fraud from fraud_transactions
           union all select 'merchant_category', merchant_category, is_fraud from fraud_transactions
           union all select 'ip_country', ip_country, is_fraud from fraud_transactions
           union all select 'entry_mode', entry_mode, is_fraud from fraud_transactions)
select column_name, value, count(*)::bigint as transactions, count(*) filter (where is_fraud = 1)::bigint as fraud_transactions,
       ((2 * 1000000 * count(*) filter (where is_fraud = 1) + count(*)) // (2 * count(*))) / 1000000.0 as fraud_rate
from s group by 1, 2
"""

RULE_BASELINE_METRICS_SQL = """
with f as (select coalesce(entry_mode = 'Manual_Keyed' and merchant_category in ('Digital Goods', 'Travel'), false) as flagged,
                  is_fraud from fraud_transactions),
a as (select count(*) filter (where flagged) as fl, count(*) filter (where flagged and is_fraud = 1) as hit,
             count(*) filter (where is_fraud = 1) as fr from f)
select fl::bigint as flagged_transactions,
       case when fl > 0 then ((2 * 1000000 * hit + fl) // (2 * fl)) / 1000000.0 end as precision,
       case when fr > 0 then ((2 * 1000000 * hit + fr) // (2 * fr)) / 1000000.0 end as recall
from a
"""

NULL_CELL_COUNTS_SQL = """
select column_name, null_cells::bigint as null_cells, (select count(*) from fraud_transactions)::bigint as rows from (
  select 'transaction_id' as column_name, count(*) filter (where transaction_id is null) as null_cells, 1 as o from fraud_transactions
  union all select 'transaction_time', count(*) filter (where transaction_time is null), 2 from fraud_transactions
  union all select 'amount', count(*) filter (where amount is null), 3 from fraud_transactions
  union all select 'user_id', count(*) filter (where user_id is null), 4 from fraud_transactions
  union all select 'device_type', count(*) filter (where device_type is null), 5 from fraud_transactions
  union all select 'merchant_category', count(*) filter (where merchant_category is null), 6 from fraud_transactions
  union all select 'ip_country', count(*) filter (where ip_country is null), 7 from fraud_transactions
  union all select 'entry_mode', count(*) filter (where entry_mode is null), 8 from fraud_transactions
  union all select 'is_fraud', count(*) filter (where is_fraud is null), 9 from fraud_transactions) order by o
"""


def dataset_preserved(original: DataFrame, labelled: DataFrame, label: str = "is_fraud") -> DataFrame:
    """One row: whether a labelled table keeps its source's columns, row count and every
    non-label value (compared as multisets with ``exceptAll`` both ways, so repeated rows
    must repeat equally often)."""
    same_columns = [c for c in original.columns if c != label] == [c for c in labelled.columns if c != label]
    keep = [c for c in original.columns if c != label and c in labelled.columns]
    a = original.select(*keep)
    b = labelled.select(*keep)
    missing = a.exceptAll(b).agg(F.count(F.lit(1)).alias("missing_rows"))
    extra = b.exceptAll(a).agg(F.count(F.lit(1)).alias("extra_rows"))
    rows = original.agg(F.count(F.lit(1)).alias("source_rows"))
    out = with_scalars(rows, labelled.agg(F.count(F.lit(1)).alias("labelled_rows")), missing, extra)
    return out.select(
        F.lit(same_columns).alias("same_columns"),
        "source_rows",
        "labelled_rows",
        "missing_rows",
        "extra_rows",
        (F.lit(same_columns) & (F.col("source_rows") == F.col("labelled_rows")) & (F.col("missing_rows") == 0)
         & (F.col("extra_rows") == 0)).alias("preserved"),
    )
