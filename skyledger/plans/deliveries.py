"""Load incremental observation deliveries into bronze and silver exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.catalogue.observations import (
    MULTIPLICITY_COLUMNS,
    flag_observations,
    join_by_source,
    summarise_sources,
    with_multiplicity,
)
from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.schema import union_losslessly
from skyledger.operators.slots import with_salt, drop_salt
from skyledger.operators.staging import checkpoint
from skyledger.plans import tables
from skyledger.plans.bronze import list_exported_deliveries
from skyledger.plans.config import Rules
from skyledger.plans.silver import SilverStage, matches_are_current
from skyledger.sources.merge_rule import MergeRule
from skyledger.sources.warehouse import Snapshot, Warehouse


def append_delivery(
    warehouse: Warehouse,
    delivery_df: DataFrame,
    delivery_id: str,
    rules: Rules = Rules(),
) -> Snapshot:
    """Append raw observations to bronze and silver, and refresh the matches for gold.

    Each delivery has its own bronze table, which silver rebuilds also read. Only the delivery's
    rows are validated and written. Completed steps are skipped, so retrying a delivery is
    idempotent. The quality gate runs on the whole silver table before matching.
    """
    table = tables.delivery_table(delivery_id)
    if not warehouse.exists(table):
        # Reject a delivery with missing columns before it can break every later rebuild.
        flag_observations(rules.names.to_standard(delivery_df), rules.checks)
        _land_delivery(warehouse, delivery_df, delivery_id, rules.names.own("id_new"))
    if table not in [
        *_get_silver_inputs(warehouse),
        *list_exported_deliveries(warehouse),
    ]:
        _merge_into_silver(warehouse, table, rules)
    if warehouse.exists(tables.SPECTRA) and not matches_are_current(warehouse):
        silver = SilverStage(warehouse, rules)
        silver.check_gate()
        silver.save_matches(
            warehouse.read(tables.SPECTRA), warehouse.read(tables.OBSERVATIONS)
        )
    return warehouse.snapshot(tables.OBSERVATIONS)


def read_merge_actions(warehouse: Warehouse, rules: Rules = Rules()) -> DataFrame:
    """Read silver, marking rows as ``inserted``, ``updated`` or ``unchanged`` by the last write."""
    snapshot = warehouse.snapshot(tables.OBSERVATIONS)
    to_standard = rules.names.to_standard
    written_df = to_standard(warehouse.read_written(snapshot))
    inserted_df = written_df.selectExpr("*", "'inserted' AS merge_action")
    if snapshot.n_writes == 1:
        return inserted_df
    previous_df = to_standard(
        warehouse.read(tables.OBSERVATIONS, snapshot.snapshot_id - 1)
    )
    totals_df = written_df.selectExpr(
        "id_new", f"struct({', '.join(MULTIPLICITY_COLUMNS)}) AS _new"
    ).distinct()
    existing_df = lookup_join(previous_df, totals_df, ["id_new"]).selectExpr(
        f"* EXCEPT (_new, {', '.join(MULTIPLICITY_COLUMNS)})",
        *(f"coalesce(_new.{name}, {name}) AS {name}" for name in MULTIPLICITY_COLUMNS),
        "IF(_new IS NULL, 'unchanged', 'updated') AS merge_action",
    )
    return inserted_df.unionByName(existing_df)


def _land_delivery(
    warehouse: Warehouse, delivery_df: DataFrame, delivery_id: str, source_key: str
) -> None:
    """Write a delivery with the export's bucketing, if any, so both can be read as one table."""
    table = tables.delivery_table(delivery_id)
    export_table = tables.RAW_OBSERVATIONS
    if (
        warehouse.exists(export_table)
        and warehouse.snapshot(export_table).bucket_key == source_key
    ):
        salted_df = with_salt(
            delivery_df, source_key, warehouse.snapshot(export_table).n_buckets
        )
        warehouse.replace(table, salted_df, [delivery_id], bucket_by=source_key)
    else:
        warehouse.replace(table, delivery_df, [delivery_id])


def _get_silver_inputs(warehouse: Warehouse) -> list[str]:
    """Return the bronze tables already loaded into silver. Each write carries this list forward."""
    return warehouse.snapshot(tables.OBSERVATIONS).inputs


def _merge_into_silver(warehouse: Warehouse, table: str, rules: Rules) -> None:
    mapping = rules.names
    inputs = [*_get_silver_inputs(warehouse), table]
    source_key = mapping.own("id_new")
    silver_df = mapping.to_standard(
        warehouse.read_by_key([tables.OBSERVATIONS], source_key)
    )
    raw_df = mapping.to_standard(warehouse.read_by_key([table], source_key))
    flagged_df = flag_observations(raw_df, rules.checks)
    if not set(drop_salt(flagged_df).dtypes) <= set(silver_df.dtypes):
        combined_df = union_losslessly(
            [drop_salt(silver_df.drop(*MULTIPLICITY_COLUMNS)), drop_salt(flagged_df)]
        )
        widened_df = with_multiplicity(with_salt(combined_df, "id_new"))
        warehouse.replace(
            tables.OBSERVATIONS,
            mapping.to_own(widened_df),
            inputs,
            bucket_by=source_key,
        )
        return

    new_totals_df = checkpoint(
        summarise_sources(flagged_df, "n_observations", "bands_observed")
    )
    existing_totals_df = join_by_source(
        silver_df, new_totals_df.select("id_new"), "left_semi"
    ).select(new_totals_df.columns)
    totals_df = aggregate(
        new_totals_df.union(existing_totals_df.distinct()),
        ["id_new"],
        n_observations="sum(n_observations)",
        has_multiple_observations="sum(n_observations) > 1",
        bands_observed="sort_array(array_distinct(flatten(collect_list(bands_observed))))",
    )
    enriched_df = join_by_source(with_salt(flagged_df, "id_new"), totals_df)
    output_df = mapping.to_own(union_all([silver_df.limit(0), enriched_df]))
    # A source's count only increases, so the highest count identifies its latest totals.
    merge_rule = MergeRule(
        [mapping.own("id_new")], ["-n_observations"], MULTIPLICITY_COLUMNS
    )
    warehouse.append(tables.OBSERVATIONS, output_df, inputs, merge=merge_rule)
