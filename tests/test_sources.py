import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlens.sources import fraud

LEGACY_COLS = "Transaction_ID string, User_ID long, Timestamp string, Amount string, Issuer_Bank string, Card_Brand string, Status string"


def legacy(spark, rows):
    return spark.createDataFrame([("PAY-1", 1, ts, amt, "Bank A", "Visa", "00: Success") for ts, amt in rows], LEGACY_COLS)


def test_fraud_time_parse_rules(spark):
    # Made-up transaction times covering each accepted and rejected form.
    texts = ["06/01/2025 10:05", "06/01/2025 10:05:09", "2025-01-06 10:05:09", "31/02/2025 10:00", "2025-13-01 08:00",
             "yesterday", "", " 06/01/2025 10:05", "6/1/2025 10:05", "2025-01-06T10:05:09", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(fraud.parse_transaction_time(F.col("t")).alias("p")).collect()]
    assert got[:3] == [dt.datetime(2025, 1, 6, 10, 5), dt.datetime(2025, 1, 6, 10, 5, 9), dt.datetime(2025, 1, 6, 10, 5, 9)]
    assert got[3:] == [None] * 8


def test_a_time_text_is_matched_once(spark):
    plan = spark.createDataFrame([("06/01/2025 10:05",)], "t string").select(fraud.parse_transaction_time(F.col("t")).alias("p"))
    text = plan._jdf.queryExecution().optimizedPlan().toString().lower()
    assert text.count("rlike") == 1 and "regexp" not in text, text


def test_label_check_rejects_other_values(spark):
    df = spark.createDataFrame([(1,), (0,), (2,)], "is_fraud int")
    with pytest.raises(fraud.LabelError, match="1 rows"):
        fraud.check_labels(df)
