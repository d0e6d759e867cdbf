"""ISO-8601 style durations (PT1H30M, PT600S, P0DT1H5M) and UTC calendar units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days, then after 'T' hours, minutes and seconds, each optional.
_DURATION = r"^P(?:(\d+)D)?T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?$"


def duration_minutes(c: Column) -> Column:
    """Total minutes of a duration string, or null when it does not parse.

    The value is trimmed and upper-cased first, and must hold at least one
    number ('PT' alone does not parse). It is computed in DOUBLE, so that no
    number is too large.
    """
    s = F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
    ok = s.rlike(_DURATION) & s.rlike(r"\d")

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(s, _DURATION, i).try_cast("double"), F.lit(0.0))

    seconds = part(1) * 86400 + part(2) * 3600 + part(3) * 60 + part(4)
    return F.when(ok, seconds / F.lit(60.0))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
