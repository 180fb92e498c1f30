"""Column helpers for card payment attempts.

A payment status is packed text ``"CC: reason"``; success is exactly ``'00: Success'``
(case and spaces count). A failed attempt has a non-NULL status other than success;
a NULL status is neither, except in the retry job, where an intent whose first
attempt is not a success counts as failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status text of an approved attempt.
SUCCESS = "00: Success"
# Retry suffix of a transaction id: one trailing -RETRY or -RETRY-<digits>.
RETRY_SUFFIX = r"-RETRY(-[0-9]+)?\z"
# Two-character decline code in front of the colon.
DECLINE_CODE = r"^([0-9A-Z]{2}):"


def is_success(status: Column | str = "payment_status") -> Column:
    """True only for the exact success text; NULL status gives false."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == F.lit(SUCCESS), F.lit(False))


def is_failed(status: Column | str = "payment_status") -> Column:
    """Non-NULL status other than success."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s != F.lit(SUCCESS), F.lit(False))


def success_rows(status: Column | str = "payment_status") -> Column:
    """Filter form of ``is_success``: a plain comparison, so the scan can push it down."""
    s = F.col(status) if isinstance(status, str) else status
    return s == F.lit(SUCCESS)


def failed_rows(status: Column | str = "payment_status") -> Column:
    """Filter form of ``is_failed`` (NOT NULL and not success), pushable to the scan."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & (s != F.lit(SUCCESS))


def is_not_success(status: Column | str = "payment_status") -> Column:
    """Anything but the exact success text, NULL included (retry-job rule)."""
    return ~is_success(status)


def intent_id(transaction_id: Column | str = "transaction_id") -> Column:
    """Payment intent of an attempt: the id with one trailing retry suffix removed."""
    t = F.col(transaction_id) if isinstance(transaction_id, str) else transaction_id
    return F.regexp_replace(t, RETRY_SUFFIX, "")


def decline_code(status: Column | str = "payment_status") -> Column:
    """The 2-character code before ':' when the status starts with one, else NULL."""
    s = F.col(status) if isinstance(status, str) else status
    return F.nullif(F.regexp_extract(s, DECLINE_CODE, 1), F.lit(""))


def clean_reason(status: Column | str = "payment_status") -> Column:
    """Text after the first ': ' up to the next ': ' or the end; NULL when there is no ': '."""
    s = F.col(status) if isinstance(status, str) else status
    return F.get(F.split(s, ": "), 1)


def clock_hour(time: Column | str = "payment_timestamp") -> Column:
    """Start of the clock hour of a time without zone, whatever zone the session has."""
    t = F.col(time) if isinstance(time, str) else time
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.extract(F.lit("SECOND"), t))


def count_where(cond: Column) -> Column:
    return F.count_if(cond)


def sum_where(cond: Column, value: Column | str) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 (not NULL) when none do."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(cond, v)), F.lit(0))
