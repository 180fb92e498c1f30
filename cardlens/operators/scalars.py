"""Attach one-row results (global aggregates) to other frames.

A global aggregate always yields exactly one row. Its columns are attached as scalar
subqueries: Spark runs the subquery once, merges subqueries over the same plan, and inlines
the value into the consuming stage, so no join is planned and no row is paired with
another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def scalar_columns(one_row: DataFrame) -> list[Column]:
    """Each column of a one-row frame as a scalar-subquery ``Column`` under its own name."""
    return [one_row.select(c).scalar().alias(c) for c in one_row.columns]


def with_scalars(df: DataFrame, *one_rows: DataFrame) -> DataFrame:
    """``df`` with the columns of each one-row frame appended to every row."""
    return df.select("*", *[c for r in one_rows for c in scalar_columns(r)])
