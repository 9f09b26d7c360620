"""The silver stage: validated observations, the quality gate, primary spectra and their matches."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from skyledger.catalogue.gold import SOURCE_ROW_COUNT_COLUMN
from skyledger.catalogue.matches import crossmatch
from skyledger.catalogue.observations import (
    OBSERVATION_TYPES,
    SOURCE_COUNTS,
    summarise_sources,
    validate_observations,
)
from skyledger.catalogue.spectra import select_primary_spectra
from skyledger.operators.frames import create_literal_df, combine_summaries
from skyledger.operators.keys import aggregate
from skyledger.operators.quality import (
    QualityGateError,
    quality_report,
    quality_summary,
)
from skyledger.operators.schema import require_columns
from skyledger.operators.slots import with_salt
from skyledger.operators.staging import stage
from skyledger.plans import tables
from skyledger.plans.config import Rules
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_STATUS_SCHEMA = """n_bronze bigint, n_silver bigint, counts_agree boolean, n_pass bigint,
    gate_passed boolean, n_primary bigint, n_match_rows bigint, n_matched bigint,
    n_matched_sources bigint"""


@dataclass(frozen=True)
class SilverStage:
    """The silver stage's steps. Each saves one table, then logs and returns a report on it.

    If ``run_id`` is set and that run already wrote the table, the step skips the write.
    """

    warehouse: Warehouse
    rules: Rules = Rules()
    run_id: str | None = None

    def refresh(
        self,
        raw_observations_df: DataFrame,
        raw_spectra_df: DataFrame,
        spectra_table: str = tables.RAW_SPECTRA,
        observation_tables: Sequence[str] = (tables.RAW_OBSERVATIONS,),
    ) -> None:
        """Run all steps. A failed gate raises after the observations are saved for inspection."""
        self.save_observations(raw_observations_df, observation_tables)
        self.save_spectra(raw_spectra_df, spectra_table)
        read = self.warehouse.read
        self.save_matches(read(tables.SPECTRA), read(tables.OBSERVATIONS))

    def save_observations(
        self,
        raw_df: DataFrame,
        input_tables: Sequence[str] = (tables.RAW_OBSERVATIONS,),
    ) -> Row:
        """Save the validated observations, then raise ``QualityGateError`` if too few pass.

        The table is bucketed by source ID so that the gold join does not need to shuffle it.
        """
        names = self.rules.names
        checks = self.rules.checks

        def build_validated_df() -> DataFrame:
            standardised_df = names.to_standard(raw_df)
            require_columns(standardised_df, OBSERVATION_TYPES)
            return names.to_own(
                validate_observations(with_salt(standardised_df, "id_new"), checks)
            )

        self._save(
            tables.OBSERVATIONS,
            build_validated_df,
            *input_tables,
            bucket_by=names.own("id_new"),
        )
        n_raw = raw_df.count()
        n_saved = self.warehouse.snapshot(tables.OBSERVATIONS).n_rows
        log.info(
            "%d bronze and %d silver rows; they agree: %s",
            n_raw,
            n_saved,
            n_raw == n_saved,
        )
        return self.check_gate()

    def check_gate(self) -> Row:
        """Report on the saved observations, and raise ``QualityGateError`` if too few pass."""
        saved_df = self.warehouse.read(tables.OBSERVATIONS)
        gate_pct = self.rules.gate_pct
        report = quality_report(saved_df, self.rules.checks, gate_pct or 0).first()
        log.info("Observations: %d pass, %d fail", report.n_pass, report.n_fail)
        for check in report.checks:
            log.info(
                "%s: %d fail, %d undecided",
                check.check_name,
                check.n_failed,
                check.n_unknown,
            )
        if gate_pct is not None and not report.gate_passed:
            raise QualityGateError(report, gate_pct)
        return report

    def save_spectra(
        self, raw_df: DataFrame, input_table: str = tables.RAW_SPECTRA
    ) -> Row:
        """Save each object's primary spectrum, recording ``input_table`` in the run log."""
        grade = self.rules.secure_grade
        saved_df = self._save(
            tables.SPECTRA, lambda: select_primary_spectra(raw_df, grade), input_table
        )
        counts_df = aggregate(
            saved_df,
            n_secure="coalesce(sum(n_rows_per_objid), 0)",
            n_primary="count(*)",
            n_repeated_objects="count_if(has_multiple_rows)",
        )
        report = combine_summaries(
            aggregate(raw_df, n_spectra="count(*)"), counts_df
        ).first()
        log.info(
            "Spectra: %d in all, %d secure, %d primary; %d objects have several",
            *report,
        )
        return report

    def save_matches(self, primaries_df: DataFrame, observations_df: DataFrame) -> Row:
        """Save each object's nearest source. Observations that failed a check are included.

        Each match stores its source's observation count, which the gold stage uses to size its join.
        """
        standardised_df = self.rules.names.to_standard(observations_df)
        staged_sources = stage(
            summarise_sources(standardised_df, "position", "n_observations"),
            **SOURCE_COUNTS,
        )
        log.info(
            "Sources: %(n_repeated_sources)d observed repeatedly, %(n_positions)d unique positions",
            staged_sources.metrics,
        )
        sources_df = staged_sources.rows.withColumnRenamed(
            "n_observations", SOURCE_ROW_COUNT_COLUMN
        )
        saved_df = self._save(
            tables.MATCHES,
            lambda: crossmatch(
                primaries_df, sources_df, self.rules.match_radius_arcsec
            ),
            tables.SPECTRA,
            tables.OBSERVATIONS,
        )
        counts_df = aggregate(
            saved_df, n_matched="count_if(is_matched)", n_total="count(*)"
        )
        report = counts_df.selectExpr(
            "*", "try_divide(100 * n_matched, n_total) AS match_pct"
        ).first()
        log.info(
            "Matched %d of %d objects (%.1f%%)", *report[:2], report.match_pct or 0
        )
        return Row(**report.asDict(), **staged_sources.metrics)

    def status(self, raw_observations_df: DataFrame) -> DataFrame:
        """Summarise the silver tables in one row, omitting those left stale by a failed gate."""
        saved_df = self.warehouse.read(tables.OBSERVATIONS)
        summary = quality_summary(saved_df, self.rules.gate_pct or 0).first()
        n_raw = raw_observations_df.count()
        validation_metrics = (
            n_raw,
            summary.n_total,
            n_raw == summary.n_total,
            summary.n_pass,
            summary.gate_passed,
        )
        match_metrics = (None,) * 4
        if summary.gate_passed:
            match_counts_df = aggregate(
                self.warehouse.read(tables.MATCHES),
                n_match_rows="count(*)",
                n_matched="count_if(is_matched)",
                n_matched_sources="count(DISTINCT IF(is_matched, id_new, NULL))",
            )
            match_metrics = (
                self.warehouse.snapshot(tables.SPECTRA).n_rows,
                *match_counts_df.first(),
            )
        return create_literal_df(
            self.warehouse.spark, [validation_metrics + match_metrics], _STATUS_SCHEMA
        )

    def _save(
        self,
        table: str,
        build_df: Callable[[], DataFrame],
        *input_tables: str,
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Write the table once per run and read it back. ``build_df`` is deferred as it runs jobs."""
        if not self.warehouse.written_by(table, self.run_id):
            self.warehouse.replace(
                table, build_df(), input_tables, self.run_id, bucket_by
            )
        return self.warehouse.read(table)


def matches_are_current(warehouse: Warehouse) -> bool:
    """Return whether the matches exist and are at least as recent as the observations."""
    observations_snapshot = warehouse.snapshot(tables.OBSERVATIONS)
    return (
        warehouse.exists(tables.MATCHES)
        and warehouse.snapshot(tables.MATCHES).written_at
        >= observations_snapshot.written_at
    )
