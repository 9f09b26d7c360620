"""Incremental table updates that avoid recomputing existing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.catalogue.matches import SourceMatcher
from skyledger.operators.joins import join_null_safe
from skyledger.operators.schema import enforce_schema
from skyledger.operators.sky import SEPARATION
from skyledger.operators.staging import checkpoint
from skyledger.plans import tables
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.warehouse import Snapshot, Warehouse

MEASUREMENT_TYPES = {
    "srcid": "bigint",
    "id_new": "string",
    "band": "string",
    "flux_peak": "double",
    "noise": "double",
    "delivered_at": "timestamp",
}

# Keep the latest delivery of each observation; the other columns are deterministic tie-breakers.
CORRECTION_ORDER = (
    "-unix_micros(delivered_at)",
    "noise",
    "flux_peak",
    "id_new",
    "band",
)


def latest_measurements(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the most recently delivered measurement for each ``srcid``."""
    return KeyedTable(
        warehouse, tables.LATEST_MEASUREMENTS, ["srcid"], CORRECTION_ORDER
    )


def apply_corrections(warehouse: Warehouse, batch_df: DataFrame, batch_id: str) -> None:
    """Upsert a batch of raw observations into ``latest_measurements``, once per ``batch_id``.

    Batches may arrive out of order. Rows with a null ``srcid`` are quarantined with all columns.
    """
    typed_df = enforce_schema(batch_df, MEASUREMENT_TYPES)
    warehouse.append(
        tables.QUARANTINE, typed_df.filter("srcid IS NULL"), [batch_id], batch_id
    )
    measurements_df = typed_df.filter("srcid IS NOT NULL").select(*MEASUREMENT_TYPES)
    latest_measurements(warehouse).upsert(measurements_df, [batch_id], batch_id)


def merge_matches(
    warehouse: Warehouse,
    primaries_df: DataFrame,
    matcher: SourceMatcher,
    run_id: str | None = None,
) -> Snapshot:
    """Sync the nearby matches table with a release, matching only new or moved objects.

    ``merge_action`` is ``inserted``, ``rematched`` or ``kept``. Objects missing from the release
    are dropped. The matcher must contain the same sources as when the table was last written.
    """
    objects_df = primaries_df.select("objid", "ra", "dec")
    if warehouse.exists(tables.NEARBY_MATCHES):
        existing_df = warehouse.read(tables.NEARBY_MATCHES).selectExpr(
            "objid", "struct(*) AS saved"
        )
        action_sql = """CASE
            WHEN saved IS NULL THEN 'inserted'
            WHEN saved.ra <=> ra AND saved.dec <=> dec THEN 'kept'
            ELSE 'rematched'
        END"""
        joined_df = join_null_safe(objects_df, existing_df, ["objid"], "left")
        actions_df = checkpoint(
            joined_df.withColumn("merge_action", F.expr(action_sql))
        )
        unchanged_df = actions_df.filter("merge_action = 'kept'").selectExpr(
            "* EXCEPT (saved)",
            "saved.id_new",
            f"saved.{SEPARATION}",
            "saved.is_matched",
        )
        new_matches_df = matcher.match(
            actions_df.filter("merge_action != 'kept'").drop("saved")
        )
        merged_df = new_matches_df.unionByName(unchanged_df)
    else:
        merged_df = matcher.match(
            objects_df.withColumn("merge_action", F.lit("inserted"))
        )
    return warehouse.replace(
        tables.NEARBY_MATCHES, merged_df, [tables.SPECTRA, tables.OBSERVATIONS], run_id
    )
