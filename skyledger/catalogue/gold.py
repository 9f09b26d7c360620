"""Gold table: observations enriched with their source's best redshift, provenance and change flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.catalogue.observations import join_by_source
from skyledger.functions.redshifts import filled_gap_sql, prefer_new_sql
from skyledger.functions.sql_text import quoted
from skyledger.operators.joins import lookup_join_with_counts, lookup_join
from skyledger.operators.keys import aggregate, get_distinct_keys
from skyledger.operators.slots import has_salt

# Per-source aggregates required by ``compute_outcomes_from_matches``.
OUTCOME_AGGREGATES = ("n_observations", "n_gap_rows", "z_original")
# Match table column holding a denormalised copy of the source's ``n_observations``.
SOURCE_ROW_COUNT_COLUMN = "n_source_rows"


def enrich_observations(
    observations: DataFrame,
    matches: DataFrame,
    match_columns: Sequence[str] = (),
    source_aggregates: DataFrame | None = None,
) -> DataFrame:
    """Left-join each observation to every object matched to its source.

    The output includes both the original and updated redshifts, plus ``match_columns``.
    For observations that only have quality flags, ``source_aggregates`` adds columns such as
    ``n_observations`` in the same join, so the wide rows are shuffled once rather than twice. If
    ``matches`` has ``SOURCE_ROW_COUNT_COLUMN``, it must be derived from these same observations.
    """
    matched = matches.filter("is_matched")
    update_exprs = (
        "id_new",
        "zgrade AS zsp_new",
        "catalogue_version AS updated_version",
        "file AS _spectrum_file",
        "root AS _spectrum_root",
        *match_columns,
    )
    updates = matched.selectExpr(*update_exprs)
    has_row_counts = (
        SOURCE_ROW_COUNT_COLUMN in matches.columns
        and "n_observations" in observations.columns
    )
    if source_aggregates is not None:
        source_lookup = source_aggregates.join(updates, "id_new", "left")
        joined = join_by_source(
            observations, source_lookup, rows_per_key="n_observations"
        )
    elif has_row_counts and not has_salt(observations):
        updates_with_counts = matched.selectExpr(
            *update_exprs, f"{SOURCE_ROW_COUNT_COLUMN} AS n_observations"
        )
        joined = lookup_join_with_counts(
            observations, updates_with_counts, ["id_new"], "n_observations"
        )
    else:
        joined = join_by_source(observations, updates)
    replaced_columns = {"file", "root", *updates.columns[1:]}
    return joined.selectExpr(
        *(
            quoted(name)
            for name in joined.columns
            if name.lower() not in replaced_columns
        ),
        "zsp_new",
        f"{prefer_new_sql('zsp_new', 'zsp_best_avail')} AS zsp_best_avail_updated",
        f"{filled_gap_sql('zsp_new', 'zsp_best_avail')} AS has_filled_gap",
        "updated_version",
        f"{prefer_new_sql('_spectrum_file', 'file')} AS file",
        "_spectrum_root AS root",
        *match_columns,
    )


def build_gold(
    observations: DataFrame,
    matches: DataFrame,
    previous_gold: DataFrame | None = None,
    source_aggregates: DataFrame | None = None,
) -> DataFrame:
    """Enrich observations and flag gaps filled since ``previous_gold`` as ``is_newly_added_specz``.

    Only matched sources can be new, so the comparison runs on the matches, before the join to
    observations fans them out.
    """
    if previous_gold is None:
        flagged_matches = matches.withColumn("_was_filled", F.lit(False))
    else:
        filled_ids = get_distinct_keys(previous_gold, "id_new", "has_filled_gap")
        previously_filled = filled_ids.withColumn("_was_filled", F.lit(True))
        flagged_matches = lookup_join(
            matches.filter("is_matched"),
            previously_filled,
            ["id_new"],
            costly_facts=True,
        )
    return enrich_observations(
        observations, flagged_matches, ["_was_filled"], source_aggregates
    ).selectExpr(
        "* EXCEPT (_was_filled)",
        "has_filled_gap AND _was_filled IS NOT TRUE AS is_newly_added_specz",
    )


def summarise_gold_outcomes(gold: DataFrame) -> DataFrame:
    """Aggregate a gold table's redshift updates to one row per ``id_new``, including null.

    ``n_rows`` counts all rows and ``n_filled`` those with a filled gap. ``z_original``,
    ``z_updated`` and ``z_filled`` are the maximum positive redshift before the update, after it,
    and among the filled rows. ``is_newly_added`` is true if any row is flagged as new.
    """
    return aggregate(
        gold,
        ["id_new"],
        n_rows="count(*)",
        n_filled="count_if(has_filled_gap)",
        z_original="max(IF(zsp_best_avail > 0, zsp_best_avail, NULL))",
        z_updated="max(IF(zsp_best_avail_updated > 0, zsp_best_avail_updated, NULL))",
        z_filled="max(IF(has_filled_gap, zsp_new, NULL))",
        is_newly_added="count_if(is_newly_added_specz) > 0",
    )


def compute_outcomes_from_matches(
    sources: DataFrame, matches: DataFrame, previous_matches: DataFrame | None = None
) -> DataFrame:
    """Compute the ``summarise_gold_outcomes`` columns without building the gold table.

    Per-source reports only need aggregates from each side, which avoids joining all observations.
    ``sources`` must contain the ``OUTCOME_AGGREGATES`` columns; other columns pass through.
    """
    all_matches = matches.selectExpr(
        "id_new", "zgrade", "is_matched", "true AS is_current"
    )
    if previous_matches is not None:
        all_matches = all_matches.union(
            previous_matches.selectExpr("id_new", "zgrade", "is_matched", "false")
        )
    match_stats = aggregate(
        all_matches.filter("is_matched"),
        ["id_new"],
        n_objects="count_if(is_current)",
        n_with_redshift="count_if(is_current AND zgrade IS NOT NULL)",
        n_positive="count_if(is_current AND zgrade > 0)",
        z_offered="max(IF(is_current AND zgrade > 0, zgrade, NULL))",
        was_offered="count_if(NOT is_current AND zgrade > 0) > 0",
    )
    all_replaced_sql = "n_objects > 0 AND n_with_redshift = n_objects"
    return sources.join(match_stats, "id_new", "left").selectExpr(
        *sources.columns,
        "n_observations * greatest(n_objects, 1) AS n_rows",
        "n_gap_rows * coalesce(n_positive, 0) AS n_filled",
        f"IF({all_replaced_sql}, z_offered, greatest(z_offered, z_original)) AS z_updated",
        "IF(n_gap_rows > 0, z_offered, NULL) AS z_filled",
        "coalesce(n_gap_rows > 0 AND n_positive > 0 AND NOT was_offered, false) AS is_newly_added",
    )
