"""Safe floating-point comparisons and ratios. Operands are SQL expressions or numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Averages of identical prices differ by rounding error, which must not be mistaken for a trend.
RELATIVE_TOLERANCE = 1e-9

Operand = str | float


def is_above(left: Operand, right: Operand) -> Column:
    """Check if ``left`` exceeds ``right`` by more than the tolerance; false if either is null."""
    tolerance = f"greatest(abs({left}), abs({right})) * {RELATIVE_TOLERANCE}"
    return F.expr(f"coalesce(({left}) - ({right}) > {tolerance}, false)")


def is_below(left: Operand, right: Operand) -> Column:
    return is_above(right, left)


def is_finite(value: str) -> Column:
    """Check that ``value`` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.expr(f"abs({value}) < double('Infinity')")


def safe_divide(numerator: Operand, denominator: Operand) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.expr(f"IF(({denominator}) > 0, ({numerator}) / ({denominator}), NULL)")


def relative_change(before: str, after: str) -> Column:
    return safe_divide(f"({after}) - ({before})", before)
