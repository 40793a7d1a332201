"""UTC date and time arithmetic and ISO-8601 formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` from the Unix epoch to ``instant``."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, DAY_SECONDS).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * DAY_SECONDS)


def add_seconds(instant: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to ``instant``. Unlike adding an interval, this is unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss`` in UTC, appending six fractional digits if nonzero."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.replace(
        F.date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit(".000000")
    )
