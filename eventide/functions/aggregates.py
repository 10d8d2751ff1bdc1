"""User-defined aggregates expressed with built-in aggregate functions.

Built-ins keep partial aggregation (map-side combine) and code generation,
which a Python aggregate would lose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_weighted_mean(value: str, weight: str) -> Column:
    """sum(value * weight) div sum(weight), truncated toward zero; null when the weights sum to 0.

    Rows where value or weight is null do not count.  ``div`` is integral
    division (no rounding through floating point), so large sums stay exact.
    """
    both = f"`{value}` IS NOT NULL AND `{weight}` IS NOT NULL"
    return F.expr(
        f"sum(CASE WHEN {both} THEN CAST(`{value}` AS BIGINT) * CAST(`{weight}` AS BIGINT) END)"
        f" div nullif(sum(CASE WHEN {both} THEN CAST(`{weight}` AS BIGINT) END), 0)")


def truncating_div(num: str, den: str) -> Column:
    """Integer division truncating toward zero (Java semantics); null on a zero divisor."""
    return F.expr(f"`{num}` div nullif(`{den}`, 0)")
