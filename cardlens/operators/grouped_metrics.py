"""Average precision per group when every group has the same rows and the same labels
(a permutation test: each group is the holdout set with one feature shuffled).

Groups are numbered 0..G-1 and hold exactly m rows and P positives each, so group g comes after g*m rows and g*P
positives. Rows are counted by group and score before anything is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.ranking import running_totals


def grouped_average_precision(df: DataFrame, group: str, score: str, label: str, m: int, positives: int) -> DataFrame:
    """``(group, ap)`` for each group; ``m`` rows and ``positives`` positives per group."""
    step = F.struct(F.col(group).cast("long").alias("g"), F.col(score).cast("double").alias("s")).alias("x")
    counts = df.groupBy(step).agg(F.count(F.lit(1)).alias("c"), F.count_if(F.col(label) == 1).alias("p"))
    steps = running_totals(counts, "x", ["c", "p"])[0].where("p > 0")
    g = F.col("x.g")
    precision = ((g + 1) * F.lit(positives) - F.col("before_p")) / ((g + 1) * F.lit(m) - F.col("before_c"))
    return steps.groupBy(g.alias(group)).agg(F.sum(F.col("p") / F.lit(float(positives)) * precision).alias("ap"))
