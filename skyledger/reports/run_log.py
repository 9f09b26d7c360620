"""History and lineage reports built from a run log, such as ``Warehouse.run_log()``.

A retried write may be logged twice and entries may arrive out of order, so table versions are
ordered by snapshot ID rather than by timestamp.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph import reachability
from skyledger.operators.joins import lookup_join
from skyledger.operators.keys import aggregate, get_top_n_per_key
from skyledger.operators.ranking import lag_within
from skyledger.operators.staging import checkpoint, stage


def snapshot_history(run_log: DataFrame) -> DataFrame:
    """Return every table snapshot with its row count change since the previous snapshot."""
    snapshots = aggregate(
        run_log, ["table_name", "snapshot_id"], entry="max(struct(written_at, n_rows))"
    ).select("table_name", "snapshot_id", "entry.*")
    lag_columns = {"snapshot_id": "previous_snapshot_id", "n_rows": "previous_n_rows"}
    return lag_within(
        snapshots, ["table_name"], ["snapshot_id"], lag_columns
    ).selectExpr(
        "* EXCEPT (previous_n_rows)",
        "try_subtract(n_rows, previous_n_rows) AS row_change",
    )


def latest_snapshots(run_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return each table's latest and previous snapshot IDs, and the one current at ``as_of``."""
    snapshots = run_log.groupBy("table_name", "snapshot_id").agg(
        (F.min("written_at") <= F.lit(as_of)).alias("existed")
    )
    table_summary = aggregate(
        snapshots,
        ["table_name"],
        n_snapshots="count(*)",
        latest_snapshot_id="max(snapshot_id)",
        as_of_snapshot_id="max(IF(existed, snapshot_id, NULL))",
    )
    # The bitwise complement reverses the sort order of any bigint without overflowing.
    previous_snapshots = (
        get_top_n_per_key(snapshots, ["table_name"], ["~snapshot_id"], 2, "place")
        .filter("place = 2")
        .selectExpr("table_name", "snapshot_id AS previous_snapshot_id")
    )
    return table_summary.join(previous_snapshots, "table_name", "left").selectExpr(
        "* EXCEPT (as_of_snapshot_id)", "as_of_snapshot_id"
    )


def stale_tables(run_log: DataFrame) -> DataFrame:
    """Return the tables whose latest snapshot is older than that of one of their inputs.

    This detects gold tables that a failed quality gate has left readable but stale.
    """
    latest_entries = aggregate(
        run_log, ["table_name"], entry="max(struct(snapshot_id, written_at, inputs))"
    )
    latest = checkpoint(latest_entries.select("table_name", "entry.*"))
    edges = latest.selectExpr(
        "* EXCEPT (inputs)", "explode(array_distinct(inputs)) AS input_name"
    )
    input_times = latest.selectExpr(
        "table_name AS input_name", "written_at AS input_written_at"
    )
    edges_with_times = lookup_join(edges, input_times, ["input_name"], "inner")
    return aggregate(
        edges_with_times.filter("input_written_at > written_at"),
        ["table_name", "snapshot_id", "written_at"],
        n_newer_inputs="count(*)",
        newest_input="max(struct(input_written_at, input_name)).input_name",
        newest_input_at="max(input_written_at)",
    )


def table_lineage(run_log: DataFrame) -> DataFrame:
    """Return each table's direct and transitive inputs with depth. Unlogged inputs are external."""
    edges = run_log.selectExpr("table_name AS origin", "explode(inputs) AS target")
    logged_tables = run_log.selectExpr(
        "table_name AS target", "true AS is_logged"
    ).distinct()
    return lookup_join(reachability(edges), logged_tables, ["target"]).selectExpr(
        "origin AS table_name",
        "target AS upstream_name",
        "depth",
        "is_logged IS NULL AS is_external",
    )


def rebuild_plan(run_log: DataFrame) -> DataFrame:
    """Return the tables to rebuild after upstream updates, with their rebuild order as ``wave``.

    Mutually dependent tables form a group (a strongly connected component), identified by its
    minimum table name, and are rebuilt together. A table ``is_outdated`` if it depends on a newer
    table in another group. Its group and all downstream groups then need a rebuild, each one wave
    after the last of its upstream groups to be rebuilt.
    """
    entry_sql = "struct(snapshot_id, written_at)"
    latest = checkpoint(aggregate(run_log, ["table_name"], entry=f"max({entry_sql})"))
    entries = run_log.selectExpr("table_name", f"{entry_sql} AS entry", "inputs")
    latest_entries = lookup_join(entries, latest, ["table_name", "entry"], "left_semi")
    raw_edges = latest_entries.selectExpr(
        "table_name AS origin", "explode(inputs) AS target"
    )
    edges = checkpoint(raw_edges.distinct())

    paths = reachability(edges)
    reversed_paths = paths.selectExpr("target AS origin", "origin AS target")
    mutual_paths = paths.join(reversed_paths, ["origin", "target"]).withColumnRenamed(
        "origin", "table_name"
    )
    cycles = aggregate(mutual_paths, ["table_name"], peer="min(target)")
    grouped = stage(
        latest.join(cycles, "table_name", "left").selectExpr(
            "table_name", "least(table_name, peer) AS group_id", "entry.written_at"
        )
    )

    for side in ("origin", "target"):
        table_info = grouped.rows.selectExpr(
            f"table_name AS {side}", f"struct(*) AS {side}_table"
        )
        edges = lookup_join(edges, grouped.reduced_to(table_info), [side], "inner")
    cross_group_edges = checkpoint(
        edges.filter("origin_table.group_id != target_table.group_id").selectExpr(
            "origin AS table_name",
            "origin_table.group_id AS origin",
            "target_table.group_id AS target",
            "target_table.written_at > origin_table.written_at AS is_outdated",
        )
    )
    outdated = cross_group_edges.filter("is_outdated")
    downstream = lookup_join(
        reachability(
            cross_group_edges.select("origin", "target"), by_longest_path=True
        ),
        outdated.selectExpr("origin AS target").distinct(),
        ["target"],
        "left_semi",
    )
    outdated_groups = outdated.selectExpr("origin AS group_id", "0 AS depth")
    groups_to_rebuild = outdated_groups.union(downstream.select("origin", "depth"))
    waves = aggregate(groups_to_rebuild, ["group_id"], wave="max(depth) + 1")
    outdated_flags = outdated.select("table_name", "is_outdated").distinct()
    return (
        lookup_join(grouped.rows, waves, ["group_id"], "inner")
        .join(outdated_flags, "table_name", "left")
        .selectExpr(
            "table_name", "group_id", "is_outdated IS TRUE AS is_outdated", "wave"
        )
    )
