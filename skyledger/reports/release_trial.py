"""Impact analysis of a new release: which filled redshifts would change, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.catalogue.matches import select_closest_matches
from skyledger.catalogue.spectra import cast_spectra
from skyledger.operators.joins import join_null_safe
from skyledger.operators.sky import SEPARATION
from skyledger.operators.staging import checkpoint


def object_states(raw_spectra: DataFrame, matches: DataFrame) -> DataFrame:
    """Join each object in a release to its match. ``is_matched`` is null for insecure objects."""
    objects = cast_spectra(raw_spectra).select("objid").distinct()
    matched = matches.select("objid", "is_matched", "id_new", "zgrade", SEPARATION)
    return checkpoint(join_null_safe(objects, matched, ["objid"], "left"))


def gap_fill_changes(before: DataFrame, after: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the sources in ``gaps`` whose redshift is ``gained``, ``lost`` or ``revised``.

    A source is filled from its closest matched object with a positive redshift. ``reason`` gives
    the new state of the previously used object or, for a gain, the previous state of the new one.
    """

    def select_fill_objects(states: DataFrame, alias: str) -> DataFrame:
        closest = select_closest_matches(states.filter("zgrade > 0"))
        return closest.selectExpr("id_new", f"struct(objid, zgrade) AS {alias}")

    joined = select_fill_objects(before, "old").join(
        select_fill_objects(after, "new"), "id_new", "full"
    )
    changed = joined.filter("NOT old.zgrade <=> new.zgrade").join(
        gaps, "id_new", "left_semi"
    )
    keyed_changes = changed.selectExpr(
        "*", "old IS NULL AS is_gain", "IF(old IS NULL, new.objid, old.objid) AS objid"
    )
    state_sql = "struct(is_matched, id_new, zgrade) AS state"
    states = before.selectExpr("true AS is_gain", "objid", state_sql).union(
        after.selectExpr("false", "objid", state_sql)
    )
    reason_sql = """CASE
        WHEN state IS NULL THEN 'absent'
        WHEN state.is_matched IS NULL THEN 'insecure'
        WHEN NOT state.is_matched THEN 'unmatched'
        WHEN state.id_new != id_new THEN 'other_source'
        WHEN (state.zgrade > 0) IS NOT TRUE THEN 'no_redshift'
        WHEN NOT old.objid <=> new.objid THEN 'outranked'
        ELSE 'remeasured'
    END"""
    return join_null_safe(
        keyed_changes, states, ["is_gain", "objid"], "left"
    ).selectExpr(
        "id_new",
        "IF(is_gain, 'gained', IF(new IS NULL, 'lost', 'revised')) AS change_type",
        f"{reason_sql} AS reason",
        "old.objid AS objid_old",
        "old.zgrade AS z_old",
        "new.objid AS objid_new",
        "new.zgrade AS z_new",
    )
