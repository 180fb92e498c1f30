"""Drift of a batch and the weekly backtest: against direct calculations."""

import datetime as dt

import numpy as np
import pytest
from cardlens.plans import drift
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_drift_equals_the_sql(spark, name):
    assert_same_rows(drift.run_scoring_batch_drift(spark, data_dir(name)), duck_rows(data_dir(name), drift.SCORING_BATCH_DRIFT_SQL))


FEW = {"rounds": 2, "max_depth": 3}
