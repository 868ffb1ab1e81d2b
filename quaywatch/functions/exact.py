"""Exact rounding without floating-point arithmetic.

Scores and durations often fall on a rounding tie, and the last digit can determine a congestion level
or trigger an alert. Ratios are therefore computed from integers and rounded once, with ties away
from zero (HALF_UP). String arguments are SQL expressions, usually column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaywatch.functions.clock import HOUR_US


def _rounded_quotient_sql(numerator: str, denominator: str) -> str:
    doubled_quotient = f"((2L * ({numerator})) div nullif({denominator}, 0))"
    return f"({doubled_quotient} - {doubled_quotient} div 2)"


def _to_decimal_sql(unscaled_value: str, scale: int) -> str:
    return (
        f"CAST({unscaled_value} AS decimal({17 - scale}, 0)) * {10**-scale:.{scale}f}"
    )


def rounded_quotient(numerator: str, denominator: str) -> Column:
    """Divide two integers and round to the nearest integer; return null if the denominator is 0."""
    return F.expr(_rounded_quotient_sql(numerator, denominator))


def rounded_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Divide two integers and round to `scale` decimal places; return null if the denominator is 0."""
    return F.expr(
        _to_decimal_sql(
            _rounded_quotient_sql(f"{10**scale}L * ({numerator})", denominator), scale
        )
    )


def rounded_hours(microseconds: str, scale: int) -> Column:
    """Convert a duration in microseconds to hours, rounded to `scale` decimal places."""
    return F.expr(
        _to_decimal_sql(
            _rounded_quotient_sql(microseconds, str(HOUR_US // 10**scale)), scale
        )
    )


def from_hundredths(hundredths: str) -> Column:
    """Convert an integer number of hundredths to a decimal."""
    return F.expr(_to_decimal_sql(hundredths, 2))
