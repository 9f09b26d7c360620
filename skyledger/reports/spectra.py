"""Audits of the spectrum catalogue, within a release and between two releases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.catalogue.spectra import PRIMARY_ORDER
from skyledger.functions.redshifts import relative_offset_sql
from skyledger.functions.sql_text import double_sql
from skyledger.operators.changes import diff_by_key
from skyledger.operators.keys import get_first_per_key

# Maximum difference, in units of 1 + z, at which two redshifts of the same object still agree.
REDSHIFT_TOLERANCE = 0.01


def redshift_conflicts(
    secure_spectra: DataFrame, tolerance: float = REDSHIFT_TOLERANCE
) -> DataFrame:
    """Return objects whose secure spectra disagree, so the redshift depends on which is primary."""
    objects = get_first_per_key(
        secure_spectra.filter("objid IS NOT NULL"),
        ["objid"],
        PRIMARY_ORDER,
        n_spectra="count_if(zgrade > 0)",
        z_min="min(IF(zgrade > 0, zgrade, NULL))",
        z_max="max(zgrade)",
    )
    conflicts = objects.filter(
        f"{relative_offset_sql('z_max', 'z_min')} > {double_sql(tolerance)}"
    )
    return conflicts.selectExpr(
        "objid", "n_spectra", "z_min", "z_max", "zgrade AS z_primary"
    )


def release_diff(old_primaries: DataFrame, new_primaries: DataFrame) -> DataFrame:
    """Return the objects a release added, removed, or changed in redshift, position or file."""

    def change_flag_sql(*columns: str) -> str:
        all_equal = " AND ".join(f"old.{column} <=> new.{column}" for column in columns)
        return f"IF(change_type = 'changed', NOT ({all_equal}), NULL)"

    diff = diff_by_key(
        old_primaries, new_primaries, ["objid"], ["zgrade", "ra", "dec", "file"]
    )
    return diff.selectExpr(
        "objid",
        "change_type",
        "old.zgrade AS z_old",
        "new.zgrade AS z_new",
        f"{change_flag_sql('zgrade')} AS redshift_changed",
        f"{change_flag_sql('ra', 'dec')} AS position_changed",
        f"{change_flag_sql('file')} AS file_changed",
    )
