"""Matches within a small radius, through an equi-join on grid cells.

The grid divides the space around the unit sphere into cubes. One side of a join goes to the cell
that holds it, and the other to every cell that it can reach: at most eight, usually one or two.
Each close pair therefore meets in exactly one cell.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.ordering import sort_key_sql
from skyledger.functions.sphere import (
    ARCSEC_PER_DEGREE,
    AXES,
    CHORD_TOLERANCE,
    chord_length,
    separation_sql,
)
from skyledger.functions.sql_text import double_sql, quoted, struct_sql
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate, get_top_n_per_key
from skyledger.operators.sky.points import SEPARATION, SkyPoints
from skyledger.operators.sky.tree import NEIGHBOUR_RANK, SkyTree
from skyledger.operators.staging import checkpoint, stage

# Smaller cells would copy more rows to their neighbours without holding much fewer.
MIN_CELL_ARCSEC = 8.0
# A cell that more catalogue rows can reach is searched through a tree instead of being listed.
CELL_CAPACITY = 256


@dataclass(frozen=True)
class _Grid:
    """The cells for one search radius, each numbered by a hash of its three coordinates."""

    radius_arcsec: float
    min_cell_arcsec: float = MIN_CELL_ARCSEC

    def place(self, points: SkyPoints) -> DataFrame:
        """Every row with the ``_cell`` that holds it; null for an unusable position."""
        return self._with_cell(
            points, f"IF({points.is_usable}, {self._cell_sql(0, 0, 0)}, NULL)"
        )

    def spread(self, points: SkyPoints) -> DataFrame:
        """Every usable row once for each ``_cell`` within the radius of it."""
        reach = chord_length(self.radius_arcsec) + CHORD_TOLERANCE
        corners = itertools.product((-reach, reach), repeat=len(AXES))
        cells = ", ".join(self._cell_sql(*corner) for corner in corners)
        usable = points.with_rows(points.usable_rows())
        return self._with_cell(usable, f"explode(array_distinct(array({cells})))")

    def _cell_sql(self, *offsets: float) -> str:
        side = double_sql(
            max(
                4 * chord_length(self.radius_arcsec), chord_length(self.min_cell_arcsec)
            )
        )
        steps = (
            f"floor((_{axis} + {double_sql(by)}) / {side})"
            for axis, by in zip(AXES, offsets)
        )
        return f"xxhash64({', '.join(steps)})"

    @staticmethod
    def _with_cell(points: SkyPoints, cell: str) -> DataFrame:
        with_vector = points.rows.selectExpr("*", *points.vector_columns("_"))
        return with_vector.selectExpr("* EXCEPT (_x, _y, _z)", f"{cell} AS _cell")


def pairs_within(
    many: SkyPoints,
    few: SkyPoints,
    radius_arcsec: float,
    min_cell_arcsec: float = MIN_CELL_ARCSEC,
) -> DataFrame:
    """Every pair of rows strictly closer than the radius, with its ``separation_arcsec``.

    ``many`` is the side whose rows may pile up on one spot; its crowded cells are split. It may be
    read twice, so it should be a plain scan or a checkpoint.
    """
    grid = _Grid(radius_arcsec, min_cell_arcsec)
    met = lookup_join(grid.place(many), grid.spread(few), ["_cell"], "inner")
    separation = separation_sql(many.ra, many.dec, few.ra, few.dec)
    return (
        met.filter(_near_in_dec_sql(many.dec, few.dec, radius_arcsec))
        .selectExpr("* EXCEPT (_cell)", f"{separation} AS {SEPARATION}")
        .filter(f"{SEPARATION} < {double_sql(radius_arcsec)}")
    )


def max_cell_occupancy(left: SkyPoints, right: SkyPoints, radius_arcsec: float) -> int:
    """The most distinct positions that both sides have in or around one cell."""
    grid = _Grid(radius_arcsec, min_cell_arcsec=0)
    lefts, rights = (
        s.with_rows(s.rows.select(*s.position).distinct()) for s in (left, right)
    )
    cells = grid.place(lefts).selectExpr("_cell", "true AS is_left")
    both = cells.union(grid.spread(rights).selectExpr("_cell", "false"))
    sizes = aggregate(
        both, ["_cell"], n="least(count_if(is_left), count_if(NOT is_left))"
    )
    return aggregate(sizes, n="coalesce(max(n), 0)").first().n


def summarise_nearby(
    centres: SkyPoints,
    others: SkyPoints,
    radius_arcsec: float,
    count: str,
    nearest: str | None = None,
) -> DataFrame:
    """Each centre with the ``count`` of other rows within the radius, and the ``nearest`` key.

    No pairs are listed: rows that share a position count as one, and crowds count by whole boxes.
    """
    placed = others.usable_rows().selectExpr(
        others.key, f"{others.ra} _ra", f"{others.dec} _dec"
    )
    spots = checkpoint(
        aggregate(placed, ["_ra", "_dec"], _key=f"min({others.key})", _n="count(*)")
    )
    index = SkyIndex(
        SkyPoints(spots, "_key", "_ra", "_dec"), radius_arcsec, weight="_n"
    )
    added = [f"_n AS {count}", *([f"_key AS {nearest}"] if nearest else [])]
    return index.nearest(centres).selectExpr(*map(quoted, centres.rows.columns), *added)


class SkyIndex:
    """A catalogue prepared for any number of nearest-neighbour lookups within one radius.

    Each cell lists the catalogue rows that can reach it, so a lookup is one join and the nearest
    row is picked within the joined row. Crowded cells are searched through a ``SkyTree``, which
    keeps the work near linear even when both sides pile up on the same spot.

    A catalogue of distinct positions may name a ``weight`` column. A lookup then returns in it the
    sum over all rows within the radius, rather than the value of the nearest.
    """

    def __init__(
        self, catalogue: SkyPoints, radius_arcsec: float, weight: str | None = None
    ):
        self._catalogue = catalogue
        self._weight = weight
        self._radius_arcsec = radius_arcsec
        self._grid = _Grid(radius_arcsec)

        reaching = self._grid.spread(catalogue)
        # One row beyond the capacity is enough to tell that a cell is crowded.
        listed = get_top_n_per_key(
            reaching, ["_cell"], [catalogue.key], CELL_CAPACITY + 1
        )
        members = f"collect_list({struct_sql(catalogue.rows.columns)})"
        cells = aggregate(
            listed,
            ["_cell"],
            _crowded=f"count(*) > {CELL_CAPACITY}",
            _members=f"IF(count(*) > {CELL_CAPACITY}, NULL, {members})",
        )
        self._cells = stage(cells, n_crowded="count_if(_crowded)")

        self._crowd = None
        if self._cells.metrics["n_crowded"]:
            crowded_cells = self._cells.rows.filter("_crowded").select("_cell")
            crowd = lookup_join(
                reaching, crowded_cells, ["_cell"], "left_semi", costly_facts=True
            )
            self._crowd = SkyTree(
                catalogue.with_rows(crowd.drop("_cell")), weight=weight
            )

    def nearest(self, probes: SkyPoints) -> DataFrame:
        """Each probe row once, with the nearest catalogue row strictly within the radius.

        The catalogue's columns and ``separation_arcsec`` are null where there is none.
        """
        met = lookup_join(
            self._grid.place(probes), self._cells, ["_cell"], costly_facts=True
        )
        if self._crowd is None:
            return self._pick_listed(met, probes)

        met = checkpoint(met)
        in_crowd = probes.with_rows(
            met.filter("_crowded").drop("_cell", "_crowded", "_members")
        )
        searched = self._crowd.nearest(in_crowd, self._radius_arcsec).drop(
            NEIGHBOUR_RANK
        )
        if self._weight:
            uncounted = probes.with_rows(searched.drop(self._weight))
            searched = self._crowd.total_within(
                uncounted, self._radius_arcsec, self._weight
            )
        return self._pick_listed(
            met.filter("_crowded IS NOT TRUE"), probes
        ).unionByName(searched)

    def _pick_listed(self, met: DataFrame, probes: SkyPoints) -> DataFrame:
        catalogue = self._catalogue
        key, ra, dec = (
            f"_row.{name}" for name in (catalogue.key, catalogue.ra, catalogue.dec)
        )
        is_close = _near_in_dec_sql(probes.dec, dec, self._radius_arcsec)
        close = f"filter(_members, _row -> {is_close})"
        measured = f"""transform({close}, _row -> struct(
            {separation_sql(probes.ra, probes.dec, ra, dec)} AS separation,
            {sort_key_sql([key])} AS tie_break,
            _row AS member))"""
        within = f"filter({measured}, _it -> _it.separation < {double_sql(self._radius_arcsec)})"
        total = f"aggregate(_all, 0L, (_sum, _it) -> _sum + _it.member.{self._weight})"
        outcome = f"struct(array_min(_all) AS _best, {total if self._weight else 'NULL'} AS _total)"
        found = (
            (
                f"coalesce(_total, 0) AS {n}"
                if n == self._weight
                else f"_best.member.{quoted(n)}"
            )
            for n in catalogue.rows.columns
        )
        # Behind a generator, the search is not copied into every later filter on its result.
        searched = met.selectExpr(
            "*", f"inline(transform(array({within}), _all -> {outcome}))"
        )
        return searched.selectExpr(
            *map(quoted, probes.rows.columns),
            *found,
            f"_best.separation AS {SEPARATION}",
        )


def _near_in_dec_sql(dec1: str, dec2: str, radius_arcsec: float) -> str:
    """A cheap test that every close pair passes, which spares most pairs the trigonometry."""
    return f"abs({dec1} - {dec2}) <= {double_sql(1.001 * radius_arcsec / ARCSEC_PER_DEGREE)}"
