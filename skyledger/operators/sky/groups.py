"""Friends-of-friends clustering of sky positions, without materialising all close pairs.

The sky is divided into cells (``clump``) so small that all members of a cell are mutually linked.
One close pair is then enough to connect two cells, and comparing their representative points
usually decides this. Only unresolved cells are subdivided into finer patches and compared again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sphere import (
    ARCSEC_PER_DEGREE,
    AXES,
    CHORD_TOLERANCE,
    chord_length,
    vector_norm_sql,
    separation_sql,
)
from skyledger.functions.sql_text import double_sql
from skyledger.operators.frames import union_all
from skyledger.operators.graph import connected_components
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate
from skyledger.operators.sky.grid import pairs_within
from skyledger.operators.sky.points import SkyPoints
from skyledger.operators.staging import checkpoint, stage

# Unresolved patches with at most this many members are compared pairwise.
SMALL_PATCH_SIZE = 64
# Below this radius, cell IDs would overflow 64 bits.
MIN_RADIUS_ARCSEC = 0.001
# Unit vectors that differ by less than this are treated as the same position.
_RESOLUTION = 2.0**-52


def linked_groups(points: SkyPoints, radius_arcsec: float) -> DataFrame:
    """Cluster valid points that are transitively linked by separations strictly below the radius.

    Returns each point's key, its group's minimum key as ``group_id``, and the ``group_size``.
    """
    if radius_arcsec < MIN_RADIUS_ARCSEC:
        raise ValueError(
            f"The linking radius must be at least {MIN_RADIUS_ARCSEC} arcsec."
        )
    members_df = checkpoint(
        points.usable_rows().selectExpr(
            f"{points.key} AS member",
            f"{points.ra} AS ra",
            f"{points.dec} AS dec",
            *points.vector_columns(""),
            f"{_fine_cell_id_sql(points.ra, points.dec, radius_arcsec)} AS clump",
        )
    )
    components_df = connected_components(_find_cell_edges(members_df, radius_arcsec))
    labelled_df = lookup_join(
        members_df.selectExpr("member", "clump AS node"), components_df, ["node"]
    ).selectExpr("member", "coalesce(component, node) AS component")
    groups_df = aggregate(
        labelled_df, ["component"], least="min(member)", size="count(*)"
    )
    joined_df = lookup_join(
        labelled_df, groups_df.filter("size > 1"), ["component"], rows_per_key="size"
    )
    return joined_df.selectExpr(
        f"member AS {points.key}",
        "coalesce(least, member) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def _fine_cell_id_sql(ra: str, dec: str, radius_arcsec: float) -> str:
    """Build SQL for a declination-ordered cell ID. Cell sides are under half the radius."""
    cell_size = double_sql(0.499 * radius_arcsec / ARCSEC_PER_DEGREE)
    zone = f"floor({dec} / {cell_size})"
    max_cos_dec = f"cos(radians(least(abs({zone}), abs({zone} + 1)) * {cell_size}))"
    return (
        f"shiftleft({zone}, 32) + floor(pmod({ra}, 360) * {max_cos_dec} / {cell_size})"
    )


def _find_cell_edges(members_df: DataFrame, radius_arcsec: float) -> DataFrame:
    """Return edges ``(a, b)`` between cells that have a pair of members closer than the radius."""
    patch_sql = "struct(clump)"
    cells_df = checkpoint(_summarise_patches(members_df, patch_sql, patch_sql))
    left, right = (
        SkyPoints(
            cells_df.selectExpr(f"struct(*) AS {side}"),
            f"{side}.patch",
            f"{side}.ra",
            f"{side}.dec",
        )
        for side in "ab"
    )
    # A representative lies within one radius of every member of its cell.
    pairs_df = pairs_within(left, right, 3 * radius_arcsec).filter(
        "a.patch.clump < b.patch.clump"
    )

    edge_dfs = []
    patch_width = 2.0 ** math.floor(math.log2(chord_length(radius_arcsec)))
    while True:
        candidates = stage(
            _prune_patch_pairs(pairs_df, radius_arcsec),
            largest_doubtful="max(IF(linked, NULL, n_members))",
        )
        edge_dfs.append(candidates.rows.filter("linked").select("a", "b"))
        if candidates.metrics["largest_doubtful"] is None:
            return union_all(edge_dfs)

        unresolved_df = candidates.rows.join(edge_dfs[-1], ["a", "b"], "left_anti")
        unresolved_cells_df = unresolved_df.selectExpr(
            "explode(array(a, b)) AS clump"
        ).distinct()
        members_df = lookup_join(
            members_df, unresolved_cells_df, ["clump"], "left_semi"
        )
        patch_width = (
            patch_width / 4
            if candidates.metrics["largest_doubtful"] > SMALL_PATCH_SIZE
            else _RESOLUTION
        )
        indices = ", ".join(
            f"floor({axis} / {double_sql(patch_width)})" for axis in AXES
        )
        parent_sql = patch_sql
        patch_sql = f"struct(clump, {indices})"
        refined_df = checkpoint(_summarise_patches(members_df, patch_sql, parent_sql))
        pairs_df = unresolved_df.select("a_patch", "b_patch")
        for side in "ab":
            children_df = refined_df.selectExpr(f"struct(*) AS {side}")
            pairs_df = pairs_df.join(
                children_df, F.expr(f"{side}_patch = {side}.parent")
            )


def _summarise_patches(
    members_df: DataFrame, patch_sql: str, parent_sql: str
) -> DataFrame:
    """Compute each patch's member count, bounding box and representative position."""
    bounds = {
        f"{agg}_{axis}": f"{agg}({axis})" for axis in AXES for agg in ("min", "max")
    }
    assigned_df = members_df.selectExpr(
        "*", f"{patch_sql} AS patch", f"{parent_sql} AS parent"
    )
    patches_df = aggregate(
        assigned_df,
        ["patch", "parent"],
        n_members="count(*)",
        at="min(struct(ra, dec))",
        **bounds,
    )
    return patches_df.selectExpr("* EXCEPT (at)", "at.*")


def _prune_patch_pairs(pairs_df: DataFrame, radius_arcsec: float) -> DataFrame:
    """Keep patch pairs that are ``linked`` by their representatives or may still contain a link."""
    linked = f"{separation_sql('a.ra', 'a.dec', 'b.ra', 'b.dec')} < {double_sql(radius_arcsec)}"
    min_distance = vector_norm_sql(
        "greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0)"
    )
    extents = ", ".join(
        f"{side}.max_{axis} - {side}.min_{axis}" for side in "ab" for axis in AXES
    )
    may_link = f"""{min_distance} <= {double_sql(chord_length(radius_arcsec) + CHORD_TOLERANCE)}
        AND greatest({extents}) > {double_sql(_RESOLUTION)}"""
    return pairs_df.selectExpr(
        "a.patch.clump AS a",
        "b.patch.clump AS b",
        "a.patch AS a_patch",
        "b.patch AS b_patch",
        "greatest(a.n_members, b.n_members) AS n_members",
        f"{linked} AS linked",
        f"{may_link} AS may_link",
    ).filter("linked OR may_link")
