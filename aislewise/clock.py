"""Reference time and lookback helpers for jobs.

Jobs never read the wall clock implicitly. Each takes ``as_of``, a timezone-aware ``datetime``, so retries
and backfills are deterministic. Day boundaries are always midnight UTC.
"""

from datetime import UTC, date, datetime, time, timedelta

# Timestamp of the retailer's table snapshot, used as the default ``as_of`` for all jobs.
SNAPSHOT_TIME = datetime(2024, 1, 31, 12, tzinfo=UTC)


def now() -> datetime:
    """Return the current UTC time, for jobs that run on live data."""
    return datetime.now(UTC)


def days_before(as_of: datetime, days: float) -> datetime:
    """Return the UTC timestamp exactly ``days`` * 24 hours before ``as_of``."""
    if as_of.tzinfo is None:
        raise ValueError(f"as_of needs a time zone, got {as_of.isoformat()}")
    return as_of.astimezone(UTC) - timedelta(days=days)


def date_before(as_of: datetime, days: int) -> date:
    """Return the UTC date ``days`` days before ``as_of``."""
    return days_before(as_of, days).date()


def midnight_before(as_of: datetime, days: int) -> datetime:
    """Return midnight on the UTC date ``days`` days before ``as_of``."""
    return datetime.combine(date_before(as_of, days), time.min, UTC)
