"""How far a new scoring batch has moved from the rows that the model was trained on, feature by feature.

Both tables are first counted by feature and value; distances come from the merged counts. Values are put in order over
the counts only, in ranges of all features together, so neither a frequent value nor a feature with very many values
makes one large task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.risk import normalized_category
from cardlens.operators.ranking import running_totals
from cardlens.plans.risk import FLAG_COLUMNS, FRAUD_FEATURE_TABLE_SQL, chronological_split, feature_table
from cardlens.sources.fraud import load_transactions
from cardlens.sources.schemas import CATEGORY_COLUMNS

NUMBERS = ["amount", "hour", "day_index", "inter_txn_minutes", *FLAG_COLUMNS]


def value_counts(training: DataFrame, batch: DataFrame) -> DataFrame:
    """feature, number or category, and how many rows of either table have the value (``t`` and ``b``)."""
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("category")) for c in NUMBERS]
    values += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), normalized_category(F.col(c)).alias("category")) for c in CATEGORY_COLUMNS]
    side = lambda df, t, b: df.select(F.explode(F.array(*values)).alias("x"), F.lit(t).alias("t"), F.lit(b).alias("b"))
    return side(training, 1, 0).unionByName(side(batch, 0, 1)).groupBy("x").agg(F.sum("t").alias("t"), F.sum("b").alias("b"))


def feature_drift(training: DataFrame, batch: DataFrame) -> DataFrame:
    """Distance, from 0 to 1, between the values that each feature has in two feature tables.

    feature, training_rows, batch_rows, drift and unseen_rows. For a category drift is half the sum of the differences
    between the values' shares (total variation), for other features the greatest difference between the shares of rows
    at or below any value (Kolmogorov-Smirnov); NULL if a table is empty. ``unseen_rows`` are the batch's rows whose
    category no training row has. Shares are compared as whole numbers, so equal distributions differ by exactly 0.
    """
    placed, (t, b) = running_totals(value_counts(training, batch), "x", ["t", "b"])
    # Every row has one value per feature, and features follow each other in the order of their names.
    features = sorted(NUMBERS + CATEGORY_COLUMNS)
    n, m = t // len(features), b // len(features)
    whole = lambda c: c.cast("decimal(19,0)")
    apart = lambda own, other: F.abs(whole(own) * whole(F.lit(m)) - whole(other) * whole(F.lit(n)))
    earlier = F.array_position(F.array(*map(F.lit, features)), F.col("x.feature")) - 1
    below = [F.col(f"before_{c}") - earlier * F.lit(rows) + F.col(c) for c, rows in (("t", n), ("b", m))]
    category = F.col("x.category").isNotNull()
    sums = placed.groupBy(F.col("x.feature").alias("feature")).agg(
        F.sum(F.when(category, apart(F.col("t"), F.col("b")))).alias("differences"), F.max(F.when(~category, apart(*below))).alias("greatest"),
        F.coalesce(F.sum(F.when(category & (F.col("t") == 0), F.col("b"))), F.lit(0)).alias("unseen_rows"),
    )
    ratio: Column = F.coalesce(F.col("differences").cast("double") / 2, F.col("greatest").cast("double")) / F.lit(float(n) * float(m) or None)
    return sums.select("feature", F.lit(n).cast("long").alias("training_rows"), F.lit(m).cast("long").alias("batch_rows"), ratio.alias("drift"), "unseen_rows")


def run_scoring_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring batch against the train part of the labelled transactions; of copies at its end the first one belongs to it."""
    features = feature_table(load_transactions(spark, data_dir))
    split = chronological_split(features, then=(F.col("inter_txn_minutes").desc(),))
    return feature_drift(split.where("split = 'train'"), feature_table(load_transactions(spark, data_dir, "scoring_batch")))


_BATCH_FEATURES_SQL = FRAUD_FEATURE_TABLE_SQL.replace("entry_mode, is_fraud\n  from fraud_transactions", "entry_mode, 0 as is_fraud\n  from scoring_batch")

SCORING_BATCH_DRIFT_SQL = f"""
with f as (select *, row_number() over (order by transaction_time, transaction_id, inter_txn_minutes desc) - 1 as place, count(*) over () as n
           from ({FRAUD_FEATURE_TABLE_SQL})),
s as (select true as trained, * exclude (place, n) from f where place < floor(n * (1 - 0.20 - 0.20))
      union all select false, * from ({_BATCH_FEATURES_SQL})),
size as (select count(*) filter (where trained) as n, count(*) filter (where not trained) as m from s),
numbers as (unpivot (select trained, {", ".join(f"{c}::double as {c}" for c in NUMBERS)} from s) on columns(* exclude trained) into name feature value v),
kinds as (unpivot (select trained, {", ".join(f"coalesce(nullif(trim({c}), ''), 'UNKNOWN') as {c}" for c in CATEGORY_COLUMNS)} from s)
          on columns(* exclude trained) into name feature value v),
below as (select feature, sum(count(*) filter (where trained)) over w as t, sum(count(*) filter (where not trained)) over w as b
          from numbers group by feature, v window w as (partition by feature order by v)),
shares as (select feature, count(*) filter (where trained) as t, count(*) filter (where not trained) as b from kinds group by feature, v),
found as (select feature, max(abs(t / n - b / m)) as drift, 0 as unseen_rows from below, size group by feature
          union all
          select feature, sum(abs(t / n - b / m)) / 2, sum(case when t = 0 then b else 0 end) from shares, size group by feature)
select feature, n as training_rows, m as batch_rows, drift, unseen_rows from found, size
"""
