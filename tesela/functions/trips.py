"""Column builders for trip records: time parsing, calendar keys, rounding.

All time arithmetic is zone-free: epoch values are added to the
``TIMESTAMP_NTZ`` epoch, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds_prefix(text: Column | str) -> Column:
    """Ten-digit rule: the first ten characters read as whole epoch seconds.

    Matches how the trip job has always parsed times: whatever the real unit
    (seconds, milliseconds or microseconds), only the first ten characters
    count. NULL when those characters are not all digits or the text is NULL.
    """
    head = F.substring(_col(text), 1, 10)
    seconds = F.when(F.regexp_like(head, F.lit(r"^[0-9]+$")), head.try_cast("bigint"))
    return F.timestamp_add("SECOND", seconds, _epoch())


def parse_trip_time(text: Column | str) -> Column:
    """Exact parse: 10/13/16 digits are epoch s/ms/us; ISO text is wall-clock.

    Anything else, or NULL, gives NULL. Sub-second precision is kept to the
    microsecond.
    """
    t = _col(text)
    digits = F.regexp_like(t, F.lit(r"^[0-9]+$"))
    n = F.length(t)
    as_long = t.try_cast("bigint")
    iso = F.regexp_like(t, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"))
    iso_ts = t.try_cast("timestamp_ntz")
    return (
        F.when(digits & (n == 10), F.timestamp_add("SECOND", as_long, _epoch()))
        .when(digits & (n == 13), F.timestamp_add("MILLISECOND", as_long, _epoch()))
        .when(digits & (n == 16), F.timestamp_add("MICROSECOND", as_long, _epoch()))
        .when(iso, iso_ts)
    )


def year_key(ts: Column | str) -> Column:
    """Four-digit year of a timestamp as a string; NULL with the timestamp."""
    return F.lpad(F.year(_col(ts)).cast("string"), 4, "0")


def month_key(ts: Column | str) -> Column:
    """Zero-padded two-digit month as a string ('01'); NULL with the timestamp."""
    return F.lpad(F.month(_col(ts)).cast("string"), 2, "0")


def round2(c: Column | str) -> Column:
    """Round half away from zero to two decimals."""
    return F.round(_col(c), 2)


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole`` as a double, NULL when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end``, fractional, for zone-free timestamps."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(60_000_000.0)


# Amounts are aggregated as decimals so a mean that is exactly halfway
# (4.165) rounds up as it should, instead of drifting below by summation error.
EXACT = "decimal(30,8)"


def exact_sum(c: Column | str) -> Column:
    """Sum computed in decimal arithmetic."""
    return F.sum(_col(c).cast(EXACT))


def exact_avg(c: Column | str) -> Column:
    """Mean computed in decimal arithmetic."""
    return F.avg(_col(c).cast(EXACT))


def sum2(c: Column | str) -> Column:
    """Exact sum rounded half away from zero to two decimals, as a double."""
    return F.round(exact_sum(c), 2).cast("double")


def mean2(c: Column | str) -> Column:
    """Exact mean rounded half away from zero to two decimals, as a double."""
    return F.round(exact_avg(c), 2).cast("double")
