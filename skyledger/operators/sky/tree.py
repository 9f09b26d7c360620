"""Nearest-neighbour search at any distance and density, using a few equi-joins.

An expanding-radius search becomes quadratic as soon as a distant probe's radius covers a whole
field. Instead, the catalogue is sorted along a space-filling curve and packed into a tree with
``FANOUT`` children per node. Each node is summarised by its bounding box and ``k`` witness points.
The distance to any node's witnesses is an upper bound on the distance to a probe's ``k`` nearest
neighbours, so boxes beyond that bound can be pruned. Nodes are split by row count rather than by
area, so the depth is logarithmic however the rows are clustered.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sphere import (
    AXES,
    CHORD_TOLERANCE,
    chord_length,
    vector_norm_sql,
    separation_sql,
)
from skyledger.functions.sql_text import double_sql, struct_sql
from skyledger.operators.frames import union_all
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate, get_top_n_per_key
from skyledger.operators.sky.points import SEPARATION, SkyPoints
from skyledger.operators.staging import SizedFrame, checkpoint, stage

NEIGHBOUR_RANK = "neighbour_rank"
FANOUT = 32
PROBES_PER_TASK = 250_000

_BOX_BYTES = 128
_Z_ORDER_BITS = 21
_BOX_BOUNDS = [
    (bound, f"{bound}_{axis}")
    for axis, bound in itertools.product(AXES, ("min", "max"))
]
_MIN_DISTANCE_SQL = vector_norm_sql(
    "greatest(min_{axis} - probe_{axis}, probe_{axis} - max_{axis}, 0)"
)
# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


class SkyTree:
    """Spatial index for finding the ``k`` catalogue rows nearest to any position.

    ``total_within`` requires distinct catalogue positions and a ``weight`` column name.
    """

    def __init__(self, catalogue: SkyPoints, k: int = 1, weight: str | None = None):
        self._catalogue = catalogue
        self._k = k

        # Among rows that share a position, only the first k can appear in a result.
        eligible_df = get_top_n_per_key(
            catalogue.usable_rows(), catalogue.position, [catalogue.key], k
        )
        member_sql = f"{struct_sql(catalogue.rows.columns)} AS member"
        z_ordered_df = (
            eligible_df.selectExpr(member_sql, *catalogue.vector_columns(""))
            .selectExpr(
                "*", f"{_z_order_sql(1)} AS coarse", f"{_z_order_sql(2)} AS fine"
            )
            .repartitionByRange("coarse", "fine")
            .sortWithinPartitions("coarse", "fine")
            .selectExpr(
                "member",
                *AXES,
                "spark_partition_id() AS part",
                f"{_ROW_IN_PARTITION} AS row_no",
            )
        )
        staged = stage(z_ordered_df, n_parts="max(part) + 1", longest="max(row_no) + 1")

        # A fixed index range per partition gives each row a global index without another pass.
        stride = FANOUT * math.ceil((staged.metrics["longest"] or 1) / FANOUT)
        self._n_slots = stride * (staged.metrics["n_parts"] or 1)
        points_df = staged.rows.selectExpr(
            "member",
            *AXES,
            f"{f'member.{weight}' if weight else '1L'} AS weight",
            f"(part * {stride}L + row_no) DIV {FANOUT} AS parent",
            f"{_in_middle_sql('row_no', FANOUT, k)} AS is_witness",
        )
        self._leaves = staged.reduced_to(points_df)
        self._lowest_boxes = checkpoint(
            _build_parent_boxes(_to_bounding_boxes(points_df), "parent", "is_witness")
        )

    def nearest(self, probes: SkyPoints, radius_arcsec: float = math.inf) -> DataFrame:
        """Join each probe to its ``k`` nearest catalogue rows strictly within the radius.

        Adds the catalogue's columns, ``separation_arcsec`` and ``neighbour_rank``. A probe without
        a neighbour appears once, with nulls in those columns.
        """
        staged_probes = stage(
            probes.rows.withColumn("_probe", F.monotonically_increasing_id())
        )
        spans = self._spans()
        frontier_df = self._start(probes, staged_probes, radius_arcsec, spans[0])
        for span in spans:
            frontier_df = self._prune(
                _expand_frontier(frontier_df, self._boxes(span, span == spans[0]))
            )

        key = self._catalogue.key
        ra = self._catalogue.ra
        dec = self._catalogue.dec
        separation = separation_sql(
            "probe_ra", "probe_dec", f"member.{ra}", f"member.{dec}"
        )
        candidates_df = (
            _expand_frontier(frontier_df, self._leaves)
            .filter(f"{vector_norm_sql('{axis} - probe_{axis}')} <= bound")
            .selectExpr("_probe", "member.*", f"{separation} AS {SEPARATION}")
        )
        nearest_df = get_top_n_per_key(
            candidates_df, ["_probe"], [SEPARATION, key], self._k, NEIGHBOUR_RANK
        )
        within_radius_df = nearest_df.filter(F.col(SEPARATION) < radius_arcsec)
        return staged_probes.rows.join(within_radius_df, "_probe", "left").drop(
            "_probe"
        )

    def total_within(
        self, probes: SkyPoints, radius_arcsec: float, name: str
    ) -> DataFrame:
        """Add the total catalogue weight strictly within each probe's radius as column ``name``.

        Boxes fully inside the radius use their precomputed weight; only boundary boxes are expanded.
        """
        staged_probes = stage(
            probes.rows.withColumn("_probe", F.monotonically_increasing_id())
        )
        spans = self._spans()
        initial_df = self._start(probes, staged_probes, radius_arcsec, spans[0])
        is_box_contained = f"{_max_distance_sql('')} < {double_sql(chord_length(radius_arcsec) - CHORD_TOLERANCE)}"
        frontier_df, contained_dfs = initial_df, []
        for span in spans:
            boxes = self._boxes(span, span == spans[0])
            candidates_df = _expand_frontier(frontier_df, boxes).filter(
                f"{_MIN_DISTANCE_SQL} <= bound"
            )
            contained_dfs.append(candidates_df.filter(is_box_contained))
            boundary_df = candidates_df.filter(f"NOT {is_box_contained}").withColumn(
                "parent", F.col("box")
            )
            frontier_df = boundary_df.select(initial_df.columns)

        ra, dec = (f"member.{coordinate}" for coordinate in self._catalogue.position)
        distance = vector_norm_sql("{axis} - probe_{axis}")
        is_within_radius = f"""{distance} <= bound AND ({distance} < bound - {double_sql(2 * CHORD_TOLERANCE)}
            OR {separation_sql("probe_ra", "probe_dec", ra, dec)} < {double_sql(radius_arcsec)})"""
        contained_dfs.append(
            _expand_frontier(frontier_df, self._leaves).filter(is_within_radius)
        )
        level_totals = [
            aggregate(level_df, ["_probe"], weight="sum(weight)")
            for level_df in contained_dfs
        ]
        totals_df = aggregate(
            union_all(level_totals), ["_probe"], **{name: "sum(weight)"}
        )
        return (
            staged_probes.rows.join(totals_df, "_probe", "left")
            .drop("_probe")
            .fillna(0, name)
        )

    def _spans(self) -> list[int]:
        """Return the number of leaf slots per box at each level, from the top down."""
        spans = [FANOUT]
        while spans[0] * FANOUT < self._n_slots:
            spans.insert(0, spans[0] * FANOUT)
        return spans

    def _start(
        self,
        probes: SkyPoints,
        staged_probes: SizedFrame,
        radius_arcsec: float,
        top_span: int,
    ) -> DataFrame:
        """Build the initial frontier: each usable probe with each top box (at most ``FANOUT``)."""
        n_cores = staged_probes.rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(n_cores, math.ceil(staged_probes.n_rows / PROBES_PER_TASK))
        return (
            staged_probes.rows.filter(probes.is_usable)
            .selectExpr(
                "_probe",
                f"{probes.ra} AS probe_ra",
                f"{probes.dec} AS probe_dec",
                *probes.vector_columns("probe_"),
                f"{double_sql(chord_length(radius_arcsec) + CHORD_TOLERANCE)} AS bound",
            )
            .repartition(n_tasks, "_probe")
            .selectExpr(
                "*",
                f"explode(sequence(0L, {(self._n_slots - 1) // top_span})) AS parent",
            )
        )

    def _boxes(self, span: int, is_top_level: bool) -> SizedFrame:
        """Return one level's boxes and their witness bounds. A top-level box is its own parent."""
        boxes_df = self._lowest_boxes
        n_leaf_boxes = span // FANOUT
        if n_leaf_boxes > 1:
            is_witness = _in_middle_sql(
                "box", n_leaf_boxes, math.ceil(self._k / FANOUT)
            )
            boxes_df = _build_parent_boxes(
                boxes_df, f"box DIV {n_leaf_boxes}", is_witness
            )
        boxes_df = boxes_df.selectExpr(
            "*", f"box DIV {1 if is_top_level else FANOUT} AS parent"
        )
        n_boxes = math.ceil(self._n_slots / span)
        return SizedFrame(boxes_df, n_boxes, n_boxes * _BOX_BYTES)

    def _prune(self, candidates_df: DataFrame) -> DataFrame:
        """Tighten each probe's bound using the nearest witness set and prune boxes beyond it."""
        max_distance = (
            f"{_max_distance_sql('witness_')} + {double_sql(CHORD_TOLERANCE)}"
        )
        witness_bound = f"IF(n_witnesses >= {self._k}, {max_distance}, NULL)"
        bound = "least(bound, min(assured) OVER (PARTITION BY _probe))"
        probe_cols = [
            "_probe",
            "probe_ra",
            "probe_dec",
            *(f"probe_{axis}" for axis in AXES),
        ]
        return (
            candidates_df.selectExpr(
                *probe_cols,
                "box",
                "bound",
                f"{_MIN_DISTANCE_SQL} AS gap",
                f"{witness_bound} AS assured",
            )
            .filter("gap <= bound")
            .selectExpr(*probe_cols, "box AS parent", "gap", f"{bound} AS bound")
            .filter("gap <= bound")
            .drop("gap")
        )


def _to_bounding_boxes(points_df: DataFrame) -> DataFrame:
    """Convert each point to a zero-size bounding box with itself as the witness."""
    bound_exprs = (
        f"{column[-1]} AS {prefix}{column}"
        for _, column in _BOX_BOUNDS
        for prefix in ("", "witness_")
    )
    return points_df.selectExpr("*", *bound_exprs, "1L AS n_witnesses")


def _build_parent_boxes(
    boxes_df: DataFrame, parent_id_sql: str, is_witness: str
) -> DataFrame:
    """Aggregate boxes by ``parent_id_sql``, taking witnesses from those matching ``is_witness``."""
    aggregates = {
        "weight": "sum(weight)",
        "n_witnesses": f"sum(IF({is_witness}, n_witnesses, 0))",
    }
    for agg_func, column in _BOX_BOUNDS:
        aggregates[column] = f"{agg_func}({column})"
        aggregates[f"witness_{column}"] = (
            f"{agg_func}(IF({is_witness}, witness_{column}, NULL))"
        )
    parents_df = aggregate(
        boxes_df.selectExpr("*", f"{parent_id_sql} AS _around"),
        ["_around"],
        **aggregates,
    )
    return parents_df.withColumnRenamed("_around", "box")


def _in_middle_sql(index_col: str, group_size: int, n: int) -> str:
    """Return a SQL predicate testing whether an index is among the middle ``n`` of its group."""
    return f"({index_col} % {group_size} - {max(0, group_size - n) // 2} BETWEEN 0 AND {n - 1})"


def _max_distance_sql(kind: str) -> str:
    """Return SQL for the distance from the probe to the farthest corner of a box or witness box."""
    return vector_norm_sql(
        f"greatest({kind}max_{{axis}} - probe_{{axis}}, probe_{{axis}} - {kind}min_{{axis}})"
    )


def _expand_frontier(frontier_df: DataFrame, children: SizedFrame) -> DataFrame:
    """Replace each frontier box with its children. Distant probes make edge boxes hot keys."""
    return lookup_join(frontier_df, children, ["parent"], "inner", costly_facts=True)


def _z_order_sql(word: int) -> str:
    """Return SQL for the first or second 63-bit word of a unit vector's Z-order index.

    Parsing binary digits as octal leaves two free bits per digit for interleaving the other axes.
    """
    scale = double_sql(2 ** (word * _Z_ORDER_BITS) / 2.001)
    quantised_coords = (
        f"floor(({axis} + 1) * {scale}) & {2**_Z_ORDER_BITS - 1}" for axis in AXES
    )
    return " + ".join(
        f"shiftleft(bigint(conv(bin({coord}), 8, 10)), {shift})"
        for shift, coord in enumerate(quantised_coords)
    )
