"""Reusable DataFrame operators that Spark does not offer as a single built-in:
global positions without a single-partition window, closed-form NTILE, ranking metrics
from positions, and exact quantiles."""
