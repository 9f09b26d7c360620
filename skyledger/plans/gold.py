"""Gold stage: build the enriched table and compare it with its previous snapshot."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from skyledger.catalogue.gold import build_gold, summarise_gold_outcomes
from skyledger.catalogue.matches import select_closest_matches
from skyledger.operators.changes import count_changes
from skyledger.plans import tables
from skyledger.plans.config import Rules
from skyledger.plans.silver import matches_are_current
from skyledger.reports.redshifts import coverage_summary
from skyledger.session import scale_shuffle_partitions
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Gold columns replicated downstream. A new release label alone does not count as a change.
PUBLISHED_COLUMNS = (
    "id_new",
    "srcid",
    "zsp_best_avail_updated",
    "has_filled_gap",
    "file",
)


class StaleMatchesError(RuntimeError):
    """Raised when the match table is older than the observations, e.g. after a failed gate."""


@dataclass(frozen=True)
class GoldStage:
    """Publishes gold once per ``run_id``, so a restarted run is never compared with itself."""

    warehouse: Warehouse
    rules: Rules = Rules()
    run_id: str | None = None

    def refresh(self) -> Row:
        """Publish gold from the silver tables. The silver stage must have completed."""
        warehouse = self.warehouse
        if not matches_are_current(warehouse):
            raise StaleMatchesError(
                "The observations changed after the match; run silver first."
            )
        observations_df = warehouse.read_by_key(
            [tables.OBSERVATIONS], self.rules.names.own("id_new")
        )
        with scale_shuffle_partitions(
            warehouse.spark, warehouse.snapshot(tables.OBSERVATIONS).n_bytes
        ):
            return self.publish(observations_df, warehouse.read(tables.MATCHES))

    def publish(
        self,
        observations_df: DataFrame,
        matches_df: DataFrame,
        source_facts_df: DataFrame | None = None,
        inputs: Sequence[str] = (tables.OBSERVATIONS, tables.MATCHES),
    ) -> Row:
        """Write the output of ``build_gold`` as a new snapshot and return its redshift coverage.

        A run counts as the first only if no snapshot exists. An unreadable snapshot is an error,
        since continuing would report every previously filled redshift as new.
        """
        warehouse = self.warehouse
        mapping = self.rules.names

        def read_gold() -> DataFrame:
            return mapping.to_standard(warehouse.read(tables.GOLD))

        if not warehouse.written_by(tables.GOLD, self.run_id):
            previous_df = read_gold() if warehouse.exists(tables.GOLD) else None
            selected_matches_df = (
                select_closest_matches(matches_df)
                if self.rules.one_match_per_source
                else matches_df
            )
            gold_df = build_gold(
                mapping.to_standard(observations_df),
                selected_matches_df,
                previous_df,
                source_facts_df,
            )
            warehouse.replace(tables.GOLD, mapping.to_own(gold_df), inputs, self.run_id)

        coverage = coverage_summary(summarise_gold_outcomes(read_gold())).first()
        log.info(
            "Sources: %d in all, %d had a redshift, %d have one, %d newly added",
            *coverage,
        )
        return coverage


def gold_change_feed(
    warehouse: Warehouse, before_id: int, after_id: int, rules: Rules = Rules()
) -> DataFrame:
    """Return the row count deltas needed to sync a replica from one gold snapshot to another."""
    snapshot_dfs = (
        warehouse.read(tables.GOLD, snapshot_id)
        for snapshot_id in (before_id, after_id)
    )
    return count_changes(*map(rules.names.to_standard, snapshot_dfs), PUBLISHED_COLUMNS)
