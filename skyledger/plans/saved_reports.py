"""Read-only reports on saved warehouse snapshots. They do not run any pipeline stage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.catalogue.gold import summarise_gold_outcomes
from skyledger.catalogue.matches import match_within_radius
from skyledger.catalogue.observations import SOURCE_COUNTS, summarise_sources
from skyledger.catalogue.spectra import select_primary_spectra, filter_secure_spectra
from skyledger.functions.casts import text_to_bigint_sql
from skyledger.functions.sql_text import quoted
from skyledger.operators.frames import create_literal_df, combine_summaries, union_all
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import checkpoint
from skyledger.plans import tables
from skyledger.plans.config import Rules
from skyledger.reports import redshifts
from skyledger.reports.release_trial import gap_fill_changes, object_states
from skyledger.sources.named_tables import NamedWarehouse
from skyledger.sources.warehouse import Snapshot, Warehouse


@dataclass(frozen=True)
class SavedRun:
    """A gold snapshot (the latest by default) and the upstream snapshots it was built from."""

    warehouse: Warehouse
    gold_snapshot_id: int | None = None
    rules: Rules = Rules()

    def coverage(self) -> DataFrame:
        """Count all sources and those with an original, updated or newly added redshift."""
        return redshifts.coverage_summary(
            summarise_gold_outcomes(self._observations(self._gold))
        )

    def sources(self) -> DataFrame:
        """Return the gold row count per source, sorted lexicographically by ID."""
        summary_df = redshifts.source_summary(
            summarise_gold_outcomes(self._observations(self._gold))
        )
        return summary_df.orderBy("sort_position")

    def counts(self) -> DataFrame:
        """Return a single row with the metrics logged by the silver and gold jobs."""
        gold_snapshot = self._gold
        silver_df = self._observations(self._silver)
        previous_snapshot = self.warehouse.snapshot(
            tables.GOLD, max(gold_snapshot.snapshot_id - 1, 0)
        )
        row_delta = (
            gold_snapshot.n_rows - previous_snapshot.n_rows
            if gold_snapshot.snapshot_id
            else None
        )
        snapshot_metrics_df = create_literal_df(
            self.warehouse.spark,
            [
                (
                    gold_snapshot.snapshot_id + 1,
                    self._spectra.n_rows,
                    gold_snapshot.n_rows,
                    row_delta,
                )
            ],
            "run_no int, n_primary bigint, n_gold bigint, gold_row_change bigint",
        )
        return combine_summaries(
            snapshot_metrics_df,
            aggregate(silver_df, n_silver="count(*)", n_pass="count_if(qc_all_pass)"),
            self._source_counts(),
            aggregate(
                self._read(self._spectra),
                n_repeated_objects="count_if(has_multiple_rows)",
            ),
            aggregate(self._read(self._matches), n_matched="count_if(is_matched)"),
            self.coverage(),
        ).select(
            *(
                "run_no",
                "n_silver",
                "n_pass",
                "n_repeated_sources",
                "n_repeated_objects",
            ),
            *("n_positions", "n_primary", "n_matched", "n_gold", "gold_row_change"),
            *("n_original", "n_updated", "n_newly_added"),
        )

    def retention(self) -> DataFrame:
        """Count the rows in the saved tables before and after each stage to expose data loss."""

        def count_rows(alias: str, *snapshots: Snapshot) -> DataFrame:
            union_df = union_all(
                [self._read(snapshot).selectExpr("1 AS one") for snapshot in snapshots]
            )
            return aggregate(union_df, **{alias: "count(*)"})

        bronze_snapshots = (
            self.warehouse.snapshot_before(t, self._silver) for t in self._silver.inputs
        )
        secure_df = filter_secure_spectra(
            self._read(self._raw_spectra), self.rules.secure_grade
        )
        counts_df = combine_summaries(
            count_rows("observed", *bronze_snapshots),
            count_rows("validated", self._silver),
            count_rows("spectra", self._raw_spectra),
            aggregate(secure_df, secure="count(*)"),
            count_rows("primaries", self._spectra),
            self._source_counts().selectExpr("n_positions AS positions"),
            count_rows("searched", self._matches),
            aggregate(self._read(self._matches), matched="count_if(is_matched)"),
            count_rows("gold", self._gold),
        )
        return redshifts.retention_by_stage(counts_df)

    def try_release(self, raw_spectra_df: DataFrame) -> DataFrame:
        """Dry-run a spectra release and return the filled redshifts it adds, removes or revises."""
        rules = self.rules
        observations_df = self._observations(self._silver)
        sources_df = checkpoint(
            summarise_sources(observations_df, "position", "n_gap_rows")
        )
        primaries_df = select_primary_spectra(raw_spectra_df, rules.secure_grade)
        objects_df = primaries_df.select("objid", "ra", "dec", "zgrade")
        matches_df = match_within_radius(
            objects_df, sources_df.drop("n_gap_rows"), rules.match_radius_arcsec
        )
        return gap_fill_changes(
            object_states(self._read(self._raw_spectra), self._read(self._matches)),
            object_states(raw_spectra_df, matches_df),
            sources_df.filter("n_gap_rows > 0").select("id_new"),
        )

    @property
    def _gold(self) -> Snapshot:
        return self.warehouse.snapshot(tables.GOLD, self.gold_snapshot_id)

    @property
    def _matches(self) -> Snapshot:
        return self.warehouse.snapshot_before(tables.MATCHES, self._gold)

    @property
    def _silver(self) -> Snapshot:
        return self.warehouse.snapshot_before(tables.OBSERVATIONS, self._matches)

    @property
    def _spectra(self) -> Snapshot:
        return self.warehouse.snapshot_before(tables.SPECTRA, self._matches)

    @property
    def _raw_spectra(self) -> Snapshot:
        return self.warehouse.snapshot_before(self._spectra.inputs[0], self._spectra)

    def _read(self, snapshot: Snapshot) -> DataFrame:
        return self.warehouse.read(snapshot.table_name, snapshot.snapshot_id)

    def _observations(self, snapshot: Snapshot) -> DataFrame:
        return self.rules.names.to_standard(self._read(snapshot))

    def _source_counts(self) -> DataFrame:
        sources_df = summarise_sources(
            self._observations(self._silver), "position", "n_observations"
        )
        return aggregate(sources_df, **SOURCE_COUNTS)


def run_counts(warehouse: Warehouse, rules: Rules = Rules()) -> DataFrame:
    """Return ``SavedRun.counts`` for every gold snapshot, with runs numbered from 1."""
    latest_id = warehouse.snapshot(tables.GOLD).snapshot_id
    return union_all(
        [SavedRun(warehouse, n, rules).counts() for n in range(latest_id + 1)]
    )


def reconcile_layers(warehouse: NamedWarehouse, rules: Rules = Rules()) -> DataFrame:
    """Count each source's bronze, silver and gold rows and matched spectra, using named tables."""
    sql_name = warehouse.sql_name
    source_id_col = quoted(rules.names.own("id_new"))
    raw_spectra_table = warehouse.snapshot(tables.SPECTRA).inputs[0]
    bronze_tables = warehouse.snapshot(tables.OBSERVATIONS).inputs
    objid_sql = text_to_bigint_sql("string(objid)")
    bronze_sql = " UNION ALL ".join(
        f"SELECT string({source_id_col}) AS id_new FROM {sql_name(t)}"
        for t in bronze_tables
    )
    return warehouse.spark.sql(f"""
        WITH raw AS ({bronze_sql}),
        objects AS (SELECT {objid_sql} AS objid, count(*) AS n FROM {sql_name(raw_spectra_table)} GROUP BY 1),
        layers AS (
            SELECT id_new, 'bronze' AS layer, 0L AS n FROM raw
            UNION ALL SELECT {source_id_col}, 'silver', 0 FROM {sql_name(tables.OBSERVATIONS)}
            UNION ALL SELECT {source_id_col}, 'gold', IF(is_newly_added_specz, 1, 0)
                FROM {sql_name(tables.GOLD)}
            UNION ALL SELECT id_new, 'match', n FROM {sql_name(tables.MATCHES)} matches
                LEFT JOIN objects ON matches.objid <=> objects.objid WHERE is_matched)
        SELECT
            id_new,
            count_if(layer = 'bronze') AS n_bronze,
            count_if(layer = 'silver') AS n_silver,
            count_if(layer = 'gold') AS n_gold,
            count_if(layer = 'match') AS n_objects,
            sum(IF(layer = 'match', n, 0)) AS n_raw_spectra,
            sum(IF(layer = 'gold', n, 0)) AS n_newly_added_rows
        FROM layers GROUP BY id_new""")
