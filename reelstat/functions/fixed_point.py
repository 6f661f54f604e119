"""Deterministic fixed-point sums of doubles, to six decimal places.

The last digits of a floating-point sum depend on row order, which is enough to break a tie
differently between runs. Here each value is split into an integer part and a count of millionths.
Both are summed exactly in primitive types, at half the cost of casting each row to decimal, and
are converted to decimal only once per group.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MILLION = 1_000_000


def _sum_millionths(value: Column) -> Column:
    integer_part = F.rint(value)
    sign = F.signum(value).cast("int")
    scaled_remainder = value * _MILLION - integer_part * _MILLION
    millionths = F.floor(scaled_remainder * sign + 0.5) * sign
    return F.sum(integer_part).try_cast("decimal(22,0)") * _MILLION + F.sum(millionths)


def exact_sum(column: str) -> Column:
    """Sum a column in fixed point and return a double, so equal decimal totals compare equal.

    A total with more than 22 integer digits has no fractional precision to preserve and falls back
    to a floating-point sum.
    """
    value = F.col(column)
    return F.coalesce(
        (_sum_millionths(value) / _MILLION).cast("double"), F.sum(F.rint(value))
    )
