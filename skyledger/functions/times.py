"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

MICROS_PER_DAY = 86_400_000_000


def utc_date_sql(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp})"
    days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}"
    return f"date_from_unix_date(CAST({days} AS INT))"


def in_utc_year_sql(timestamp: str, year: int) -> str:
    """Check that a timestamp is in a UTC year, using a range for Parquet predicate pushdown."""
    start, end = (
        f"make_timestamp({bound}, 1, 1, 0, 0, 0, 'UTC')" for bound in (year, year + 1)
    )
    return f"({timestamp} >= {start} AND {timestamp} < {end})"


def is_later_by_sql(later: str, earlier: str, days: int) -> str:
    """Check that ``later`` is more than ``days`` 24-hour periods after ``earlier``."""
    return f"(unix_micros({later}) - unix_micros({earlier}) > {days * MICROS_PER_DAY})"
