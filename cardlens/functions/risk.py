"""Column helpers for transaction risk: the seven binary flags and the weighted rule score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rapid repeat: previous transaction of the same user under this many seconds earlier,
# and an amount under this value.
RAPID_SECONDS = 600
RAPID_AMOUNT = 100
NO_PREVIOUS_MINUTES = 9999.0

# Rule score weights in hundredths, one per flag.
RULE_WEIGHTS = {
    "is_manual_keyed": 75,
    "is_digital_goods": 65,
    "is_travel": 20,
    "is_mobile": 30,
    "is_non_us": 25,
    "rapid_low_value": 100,
    "is_overnight": 20,
}


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def flag_columns(gap_micros: Column, hour: Column) -> dict[str, Column]:
    """The seven 0/1 flags. Matches are exact; a NULL country counts as not US."""
    rapid = gap_micros.isNotNull() & (gap_micros < F.lit(RAPID_SECONDS * 1_000_000)) & (F.col("amount") < F.lit(RAPID_AMOUNT))
    return {
        "rapid_low_value": _flag(rapid),
        "is_manual_keyed": _flag(F.col("entry_mode") == "Manual_Keyed"),
        "is_digital_goods": _flag(F.col("merchant_category") == "Digital Goods"),
        "is_travel": _flag(F.col("merchant_category") == "Travel"),
        "is_mobile": _flag(F.col("device_type") == "mobile"),
        "is_non_us": _flag(~F.col("ip_country").eqNullSafe(F.lit("US"))),
        "is_overnight": _flag(hour.between(0, 5)),
    }


def rule_score() -> Column:
    """Weighted sum of the flags in integer hundredths (0..335)."""
    total = F.lit(0)
    for name, w in RULE_WEIGHTS.items():
        total = total + F.col(name) * F.lit(w)
    return total.cast("int")


def normalized_category(c: Column) -> Column:
    """Trimmed value; NULL or blank becomes 'UNKNOWN' (case kept)."""
    return F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit("UNKNOWN"))


def sigmoid(x: Column) -> Column:
    """Logistic function with the argument clipped to [-30, 30]."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.greatest(F.least(x, F.lit(30.0)), F.lit(-30.0))))
