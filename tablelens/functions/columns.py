"""Per-row column expressions.  All are built-in Spark expressions, so they stay inside
whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Start-hour bands of the trip analysis: (first hour, hour after the last, label).
# Hours outside every band (21:00 to 03:59) are 'Night'.
TIME_PERIODS = [
    (4, 6, "Early Morning"),
    (6, 9, "Morning"),
    (9, 12, "Mid-Morning"),
    (12, 13, "Midday"),
    (13, 17, "Afternoon"),
    (17, 19, "Evening"),
    (19, 21, "Late Evening"),
]
NIGHT = "Night"

# Sphere radius in metres and miles per kilometre used for trip distances.
EARTH_RADIUS_M = 6378137.0
MILES_PER_KM = 0.621371


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: ColumnOrName) -> Column:
    """Wall-clock text ``YYYY-MM-DD HH:MM:SS[.fff]`` to ``timestamp_ntz``; bad text gives null."""
    return _col(c).try_cast(T.TimestampNTZType())


def calendar_date(c: ColumnOrName) -> Column:
    """Calendar date of a date or timestamp text (time of day dropped); bad text gives null."""
    return _col(c).try_cast(T.DateType())


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole days from the date of ``start`` to the date of ``end`` (may be zero or negative)."""
    return F.datediff(calendar_date(end), calendar_date(start))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed fractional minutes from ``start`` to ``end`` (timestamps)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def time_period(ts: ColumnOrName) -> Column:
    """Start-hour band of a timestamp; null stays null."""
    hour = F.hour(_col(ts))
    expr = F.when(_col(ts).isNull(), F.lit(None).cast("string"))
    for lo, hi, label in TIME_PERIODS:
        expr = expr.when((hour >= lo) & (hour < hi), F.lit(label))
    return expr.otherwise(F.lit(NIGHT))


def day_type(ts: ColumnOrName) -> Column:
    """'weekend' on Saturday or Sunday, else 'weekday'; null stays null."""
    c = _col(ts)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.dayofweek(c).isin(1, 7), F.lit("weekend"))
        .otherwise(F.lit("weekday"))
    )


def great_circle_miles(lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName) -> Column:
    """Great-circle distance in miles on a sphere (Vincenty's formula for the sphere).

    Stable for both tiny and antipodal distances; null when any coordinate is null.
    """
    a = F.radians(_col(lat1))
    b = F.radians(_col(lat2))
    lon = F.radians(_col(lng2)) - F.radians(_col(lng1))
    y = F.sqrt(
        F.pow(F.cos(b) * F.sin(lon), 2)
        + F.pow(F.cos(a) * F.sin(b) - F.sin(a) * F.cos(b) * F.cos(lon), 2)
    )
    x = F.sin(a) * F.sin(b) + F.cos(a) * F.cos(b) * F.cos(lon)
    return F.lit(EARTH_RADIUS_M) * F.atan2(y, x) / F.lit(1000.0) * F.lit(MILES_PER_KM)


def percent_of(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``100 * num / den`` as double; a zero or null denominator gives null."""
    return F.try_divide(F.lit(100.0) * _col(num).cast("double"), _col(den).cast("double"))


def replace_values(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Rename whole values; values not in ``mapping`` pass through unchanged."""
    col = _col(c)
    if not mapping:
        return col
    items = list(mapping.items())
    expr = F.when(col == F.lit(items[0][0]), F.lit(items[0][1]))
    for old, new in items[1:]:
        expr = expr.when(col == F.lit(old), F.lit(new))
    return expr.otherwise(col)


def binary_label(c: ColumnOrName, positive: str, negative: str | None = None) -> Column:
    """Label to 0/1.  With only ``positive``: 1 when equal, else 0 (null stays null).
    With ``negative`` too: other values give null."""
    col = _col(c)
    if negative is None:
        return (col == F.lit(positive)).cast("int")
    return F.when(col == F.lit(positive), F.lit(1)).when(col == F.lit(negative), F.lit(0))


def booleans_to_int(df: DataFrame) -> DataFrame:
    """Cast every boolean column to 0/1 integers, keeping names and order."""
    return df.select(
        *[
            F.col(f.name).cast("int").alias(f.name) if isinstance(f.dataType, T.BooleanType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Convert the given columns to double; values that are not numbers become null."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in cols})


def interaction_label(*cols: ColumnOrName, sep: str = ".") -> Column:
    """Cross factors into one label ``a.b``; null when any part is null."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def percent_label(c: ColumnOrName, digits: int = 1, prefix: str | None = None) -> Column:
    """Round half-to-even and format as text with a trailing '%' (6.25 at one digit is '6.2%')."""
    text = F.format_string(f"%.{digits}f%%", F.bround(_col(c), digits))
    return F.concat(F.lit(prefix), text) if prefix else text
