"""Calendar conversions and exact price arithmetic.

Daily reporting uses the Sydney calendar while the feed's instants are UTC.
Averages and ratios are rounded half away from zero to nine places,
computed on integer units so no intermediate rounding can creep in.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORTING_ZONE = "Australia/Sydney"

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts, zone: str = REPORTING_ZONE) -> Column:
    """Calendar date of an instant in ``zone``, daylight saving included.

    Works from epoch microseconds, so the session time zone plays no part.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(_col(ts), zone))
    return F.date_from_unix_date(F.floor(shifted / _MICROS_PER_DAY).cast("int"))


def hour_start(ts) -> Column:
    """Start of the UTC hour containing an instant, whatever the session zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_wall_clock(ts) -> Column:
    """An instant's UTC wall-clock reading as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                              _col(ts).cast("timestamp_ntz"))


def _units(c, scale: int) -> Column:
    """A decimal with ``scale`` places as an integer count of 10^-scale."""
    return (_col(c) * F.lit(10 ** scale)).cast("decimal(38,0)")


def divide_half_up(num, den, scale: int = 9, out_type: str = "decimal(28,9)",
                   num_scale: int = 9, den_scale: int = 9) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    NULL when either side is NULL or the divisor is zero.  The quotient is
    formed on integer units as ``floor((2|n|·10^k + |d|) / 2|d|)``, the exact
    half-away rounding of the true ratio, so no intermediate rounding occurs.
    """
    n = _units(num, num_scale)
    d = _units(den, den_scale)
    shift = scale + den_scale - num_scale
    two_d = (F.lit(2) * F.abs(d)).cast("decimal(38,0)")
    m = (F.lit(2) * F.abs(n) * F.lit(10 ** shift) + F.abs(d)).cast("decimal(38,0)")
    whole = F.try_divide(m - m % two_d, two_d).try_cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    step = F.lit(Decimal(1).scaleb(-scale))
    value = signed.try_cast("decimal(28,0)") * step
    return F.when(d != 0, value.try_cast(out_type))


def mean_half_up(total, count, scale: int = 9,
                 out_type: str = "decimal(18,9)") -> Column:
    """``total / count`` for a decimal sum and a row count, exact half-up."""
    return divide_half_up(total, count, scale=scale, out_type=out_type,
                          num_scale=scale, den_scale=0)


def change(current, previous) -> Column:
    """Day-over-day change: current minus previous."""
    return _col(current) - _col(previous)


def change_ratio(current, previous) -> Column:
    """Change as a fraction of the previous value (-0.1 is a 10% fall).

    NULL when the previous value is NULL or zero; rounded half away from
    zero to nine places.
    """
    return divide_half_up(change(current, previous), previous,
                          out_type="decimal(28,9)")
