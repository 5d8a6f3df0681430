"""Text cells for dashboard snapshots.

A snapshot is plain text: NULL becomes the empty string, decimals are
written as plain numbers without trailing zeros, dates as ``yyyy-MM-dd``,
timestamps as ``yyyy-MM-dd HH:mm:ss+00:00`` in UTC, and other values in
Spark's standard text form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions.measures import utc_wall_clock


def _all_digits(c: Column, scale: int) -> Column:
    """All digits of a decimal with ``scale`` places."""
    units = (F.abs(c) * F.lit(10 ** scale)).cast("decimal(38,0)").cast("string")
    padded = F.lpad(units, F.greatest(F.length(units), F.lit(scale + 1)), F.lit("0"))
    whole = F.substr(padded, F.lit(1), F.length(padded) - scale)
    return F.concat(F.when(c < 0, "-").otherwise(""), whole, F.lit("."), F.right(padded, F.lit(scale)))


def _plain_decimal(c: Column, scale: int) -> Column:
    """A decimal as text without closing zeros, never in exponent form.

    Casting a small decimal to text gives ``1E-9`` or ``0E-9`` under some
    session settings; only those are spelled out.
    """
    text = c.cast("string")
    if not scale:
        return text
    spelled = F.when(text.contains("E"), _all_digits(c, scale)).otherwise(text)
    return F.rtrim(F.rtrim(spelled, F.lit("0")), F.lit("."))


def cell_text(c: Column, dtype: T.DataType) -> Column:
    """One value as snapshot text; NULL becomes ``''``."""
    if isinstance(dtype, T.DecimalType):
        text = _plain_decimal(c, dtype.scale)
    elif isinstance(dtype, T.TimestampType):
        text = F.concat(F.date_format(utc_wall_clock(c), "yyyy-MM-dd HH:mm:ss"),
                        F.lit("+00:00"))
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def export_cells(df: DataFrame) -> DataFrame:
    """Every column of ``df`` as snapshot text, same names and order."""
    return df.select([cell_text(F.col(f.name), f.dataType).alias(f.name)
                      for f in df.schema.fields])
