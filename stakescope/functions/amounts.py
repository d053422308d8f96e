"""Exact arithmetic on monetary amounts.

Floating-point sums vary with partitioning, which can change a threshold check or a rounded
digit. Amounts therefore stay integer lamports or decimals and are cast to double only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    lit,
    pmod,
    shiftright,
    sign,
    try_divide,
    try_mod,
    when,
)

from stakescope.settings import LAMPORTS_PER_SOL

# Integer lamport amounts that may exceed 64 bits.
LAMPORTS_TYPE = "decimal(38,0)"
# Prices and SOL amounts that arrive as doubles with up to six decimal places.
PRICE_TYPE = "decimal(28,6)"
# Number of decimal places needed to express one lamport in SOL.
LAMPORT_DIGITS = 9

_LOW_BITS = 22


def exact_sum(lamports: Column | str) -> Column:
    """Sum 64-bit amounts into a ``LAMPORTS_TYPE`` total, which may exceed 64 bits.

    The high and low bits are summed as separate longs and combined once per group. On event-level
    data this is more than twice as fast as summing decimals. It is safe for up to
    2e12 rows and 3e25 lamports per group.
    """
    base = 1 << _LOW_BITS
    high_sum = F.sum(shiftright(lamports, _LOW_BITS))
    low_sum = F.sum(pmod(lamports, base))
    return high_sum.cast(LAMPORTS_TYPE) * base + low_sum


def exact_mean(lamports: Column, count: Column) -> Column:
    """Divide integer lamports by a count to 12 decimal places; null when the count is 0.

    Equal fractions give equal results, and rounding never crosses an integer lamport boundary, so
    the result is safe to rank and compare against thresholds.
    """
    return try_divide(lamports.cast("decimal(26,0)"), count)


def to_sol(lamports: Column | str) -> Column:
    """Convert lamports to SOL without rounding."""
    return try_divide(lamports, lit(float(LAMPORTS_PER_SOL)))


def rounded_sol(lamports: Column, digits: int, *, half_even: bool = False) -> Column:
    """Convert lamports to SOL rounded to ``digits`` decimal places, using HALF_UP by default."""
    round_fn = bround if half_even else F.round
    return to_sol(round_fn(lamports.cast("decimal(38,9)"), digits - LAMPORT_DIGITS))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null when ``total`` is 0."""
    # Scaling first is more accurate, but may not give exactly 100 for amounts above 2 ** 53 / 100.
    scaled_first = ratio(part.cast("double") * 100, total)
    return when(part == total, ratio(part, total) * 100).otherwise(scaled_first)


def rounded_ratio(
    numerator: Column, denominator: Column, digits: int, *, half_even: bool = False
) -> Column:
    """Divide two exact numbers without double rounding; null when the denominator is 0.

    Decimal division rounds its own result, so the quotient is instead truncated after one guard
    digit, and the remainder distinguishes an exact tie from a value just above it.
    """
    scale = 10 ** (digits + 1)
    dividend = numerator.cast("decimal(38,6)") * scale
    divisor = denominator.cast("decimal(38,6)")
    remainder = try_mod(dividend, divisor)
    truncated = try_divide(dividend - remainder, divisor)
    if not half_even:
        return F.round(truncated, -1) / float(scale)
    tie_adjustment = (sign(remainder) * sign(divisor) / 2).cast("decimal(2,1)")
    return bround(truncated + tie_adjustment, -1) / float(scale)


def rounded_percent(part: Column, total: Column, *, half_even: bool = False) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal; null when ``total`` is 0."""
    return rounded_ratio(
        part.cast("decimal(38,6)") * 100, total, 1, half_even=half_even
    )
