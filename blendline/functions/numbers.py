"""Column expressions for lenient numbers, safe ratios and percent changes.

All stay JVM-side and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Decimal notation with an optional exponent. A cast alone also accepts type
# suffixes and hexadecimal text, which no platform means as a number.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def lenient_double(c) -> Column:
    """Text read as a number; empty, ``n/a`` or other unparsable text is NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER), text.try_cast(T.DoubleType()))


def whole_number(c) -> Column:
    """Text or number read as a whole number: ``'31.0'`` gives 31, ``'31.5'`` NULL."""
    d = lenient_double(_col(c).cast(T.StringType()))
    return F.when(d == F.floor(d), d.cast(T.LongType()))


def is_number(c) -> Column:
    """Text that reads as a finite number."""
    d = lenient_double(c)
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))


def is_whole_number(c) -> Column:
    """Text that reads as a whole number ('31.0' counts, '31.5' does not)."""
    d = lenient_double(c)
    return d.isNotNull() & (d == F.floor(d))


def ratio(numerator, denominator, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half-even; NULL when either side is
    NULL or the denominator is 0."""
    return F.bround(F.try_divide(_col(numerator).cast(T.DoubleType()),
                                 _col(denominator).cast(T.DoubleType())), places)


def change_pct(current, previous, places: int = 1) -> Column:
    """``(current - previous) / previous * 100`` rounded half-even; NULL when
    either is NULL or the previous value is 0."""
    cur = _col(current).cast(T.DoubleType())
    prev = _col(previous).cast(T.DoubleType())
    return F.bround(F.try_divide(cur - prev, prev) * F.lit(100.0), places)
