"""Rules for updating redshifts with new measurements. A negative old value means "missing"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.sql_text import quoted


def prefer_new(new: str, old: str) -> Column:
    """Apply ``prefer_new_sql`` to the named columns, escaping their names."""
    return F.expr(prefer_new_sql(quoted(new), quoted(old)))


def filled_gap(new: str, old: str) -> Column:
    """Apply ``filled_gap_sql`` to the named columns, escaping their names."""
    return F.expr(filled_gap_sql(quoted(new), quoted(old)))


def prefer_new_sql(new: str, old: str) -> str:
    """Return the new value, even if negative, falling back to the old value when it is null."""
    return f"coalesce({new}, {old})"


def filled_gap_sql(new: str, old: str) -> str:
    """Check whether a valid measurement fills a missing value rather than updating a known one."""
    return f"({new} IS NOT NULL AND {new} > 0 AND {old} < 0)"


def relative_offset_sql(value: str, reference: str) -> str:
    """Compute the redshift difference normalised by ``1 + z``, equivalent to a velocity offset."""
    return f"try_divide({value} - {reference}, 1 + {reference})"
