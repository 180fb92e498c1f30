import datetime as dt
import os
import tempfile
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardlens.operators.ranking import shuffled
from cardlens.plans import risk


def test_single_class_part_is_rejected(spark):
    t0 = dt.datetime(2025, 1, 6)
    rows = [(i, t0 + dt.timedelta(hours=i), Decimal("10.00"), 1, "web", "Grocery", "US", "Chip", 1 if i < 4 else 0) for i in range(10)]
    df = spark.createDataFrame(
        rows,
        "transaction_id long, transaction_time timestamp_ntz, amount decimal(18,2), user_id long, device_type string, "
        "merchant_category string, ip_country string, entry_mode string, is_fraud int",
    )
    with pytest.raises(risk.SplitError):
        risk.chronological_split(df)
    alternating = df.withColumn("is_fraud", (F.col("transaction_id") % 2).cast("int"))
    parts = {r.split: r["count"] for r in risk.chronological_split(alternating).groupBy("split").count().collect()}
    assert parts == {"train": 6, "calibration": 2, "test": 2}


def test_shuffled_numbers_are_a_permutation(spark):
    for n in (1, 2, 7, 1000):
        seen = [[r[0] for r in spark.range(n).select(shuffled(F.col("id"), n, F.lit(seed))).collect()] for seed in (1, 2)]
        assert sorted(seen[0]) == sorted(seen[1]) == list(range(n))
    moved = np.corrcoef(seen[0], range(n))[0, 1]
    assert seen[0] != seen[1] and abs(moved) < 0.15 and abs(np.corrcoef(*seen)[0, 1]) < 0.15
