"""Archived full releases of the spectrum catalogue, stored in one table alongside the current one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.versions import parse_version_sql
from skyledger.operators.frames import create_literal_df, union_all
from skyledger.operators.joins import lookup_join
from skyledger.operators.staging import SizedFrame, stage

CURRENT_LABEL = "current"


def get_latest_release(archive: DataFrame) -> DataFrame:
    """Return the rows of the highest valid archived version, or no rows if there is none."""
    latest_version = (
        _parse_versions(archive).agg(F.max_by("catalogue_version", "number")).first()[0]
    )
    return archive.filter(F.col("catalogue_version") == F.lit(latest_version))


@dataclass(frozen=True)
class ReleaseSeries:
    """Archived releases in version order, then the current one, numbered by ``run_no`` from 1."""

    releases: SizedFrame
    spectra: DataFrame

    @classmethod
    def of(cls, archive: DataFrame, current: DataFrame) -> ReleaseSeries:
        """Build the ordered release series, excluding archive rows with a malformed version."""
        current_version_df = create_literal_df(
            archive.sparkSession, [(CURRENT_LABEL,)], "catalogue_version string"
        )
        # An unpartitioned window is safe here: there is only one row per release.
        run_no = F.row_number().over(Window.orderBy(F.asc_nulls_last("number")))
        releases = stage(
            union_all([_parse_versions(archive), current_version_df]).select(
                F.col("catalogue_version").alias("release_label"),
                run_no.alias("run_no"),
            )
        )
        label = F.nullif(F.col("catalogue_version"), F.lit(CURRENT_LABEL))
        labelled = union_all(
            [
                archive.withColumn("release_label", label),
                current.withColumn("release_label", F.lit(CURRENT_LABEL)),
            ]
        )
        return cls(
            releases, lookup_join(labelled, releases, ["release_label"], "inner")
        )

    @property
    def last_run(self) -> int:
        """The ``run_no`` of the current release."""
        return self.releases.n_rows


def _parse_versions(archive: DataFrame) -> DataFrame:
    versions = archive.select("catalogue_version").distinct()
    parsed = versions.selectExpr(
        "*", f"{parse_version_sql('catalogue_version')} AS number"
    )
    return parsed.filter("number IS NOT NULL")
