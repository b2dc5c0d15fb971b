"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from factorloom.settings import LOOKBACK_DAYS

_SECONDS_PER_DAY = 86_400


def date_literal(day: date) -> str:
    return f"DATE'{day.isoformat()}'"


def format_date_stamp(day: str) -> str:
    """Format a date as ``yyyyMMdd`` for use in directory and file names."""
    return f"date_format({day}, 'yyyyMMdd')"


def in_trailing_window(
    day: str, end_date: str, lookback_days: int = LOOKBACK_DAYS
) -> str:
    """Check whether ``day`` is between ``end_date - lookback_days`` and ``end_date``, inclusive."""
    return f"({day} BETWEEN date_sub({end_date}, {lookback_days}) AND {end_date})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def date_from_nanoseconds(nanoseconds: str) -> str:
    """Convert nanoseconds since the Unix epoch to a UTC date."""
    return utc_date(f"timestamp_micros({nanoseconds} DIV 1000)")


def seconds_since_midnight(day: str, timestamp: str) -> str:
    """Return the whole seconds from midnight UTC on ``day`` to ``timestamp``."""
    return (
        f"(unix_seconds({timestamp}) - bigint(unix_date({day})) * {_SECONDS_PER_DAY})"
    )


def year_month(day: str) -> str:
    """Return the year and month as a ``yyyyMM`` integer."""
    return f"(year({day}) * 100 + month({day}))"
