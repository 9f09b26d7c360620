"""Repair missing and misspelt source ids using the prior catalogue."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.schema import enforce_schema
from skyledger.operators.sky import SkyPoints, summarise_nearby

# Prior positions closer than this are treated as the same position.
POSITION_TOLERANCE_ARCSEC = 0.1

_ID_POSITION_TYPES = {"id_new": "string", "ra_parent": "double", "dec_parent": "double"}
_NORMALISED_ID_SQL = (
    f"translate(trim(id_new), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
)


def repair_ids(
    raw: DataFrame,
    prior: DataFrame,
    tolerance_arcsec: float = POSITION_TOLERANCE_ARCSEC,
) -> DataFrame:
    """Return all observations with ``id_new`` repaired, plus ``id_original`` and ``id_status``.

    Ids found in the prior catalogue are ``known``. Others are replaced by a unique match on the id,
    ignoring ASCII case and padding (``spelling``), falling back to a unique match on coordinates
    (``position``). Ids with no unique match are left unchanged (``unresolved``).
    """
    typed = enforce_schema(raw, _ID_POSITION_TYPES)
    prior_sources = prior.filter("id_new IS NOT NULL")
    id_positions = typed.select(*_ID_POSITION_TYPES).distinct()
    known_ids = prior_sources.select("id_new")
    unmatched = lookup_join(
        id_positions, known_ids, ["id_new"], "left_anti", costly_facts=True
    )

    normalised_id_lookup = aggregate(
        prior_sources.selectExpr("id_new", f"{_NORMALISED_ID_SQL} AS folded"),
        ["folded"],
        by_spelling="IF(count(*) = 1, min(id_new), NULL)",
    )
    spelling_candidates = lookup_join(
        unmatched.selectExpr("*", f"{_NORMALISED_ID_SQL} AS folded"),
        normalised_id_lookup,
        ["folded"],
    )
    repair_candidates = summarise_nearby(
        SkyPoints(spelling_candidates, *_ID_POSITION_TYPES),
        SkyPoints(prior_sources, *_ID_POSITION_TYPES),
        tolerance_arcsec,
        "n_near",
        "nearest",
    )
    repair_sql = """CASE
        WHEN by_spelling IS NOT NULL THEN struct('spelling' AS status, by_spelling AS id)
        WHEN n_near = 1 THEN struct('position' AS status, nearest AS id)
        ELSE struct('unresolved' AS status, id_new AS id)
    END"""
    joined = lookup_join(
        typed,
        repair_candidates.selectExpr(*_ID_POSITION_TYPES, f"{repair_sql} AS _repair"),
        list(_ID_POSITION_TYPES),
    )
    repaired_columns = {
        "id_new": F.coalesce("_repair.id", "id_new"),
        "id_original": F.col("id_new"),
        "id_status": F.coalesce("_repair.status", F.lit("known")),
    }
    return joined.withColumns(repaired_columns).drop("_repair")
