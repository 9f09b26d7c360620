from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from skyledger.cli import main
from skyledger.operators.frames import create_literal_df
from skyledger.reports.run_log import snapshot_history, table_lineage
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.named_tables import NamedWarehouse
from skyledger.sources.warehouse import SnapshotNotFoundError
from tests.rows import collect_tuples

TABLE = "silver.things"


def test_each_snapshot_keeps_its_own_rows_and_schema(spark, warehouse):
    warehouse.replace(TABLE, spark.range(2))
    warehouse.replace(TABLE, spark.range(1).selectExpr("'x' AS id", "true AS flag"))
    warehouse.replace(TABLE, spark.range(0).selectExpr("1.5D AS other"))
    assert collect_tuples(warehouse.read(TABLE, 0)) == [(0,), (1,)]
    assert collect_tuples(warehouse.read(TABLE, 1)) == [("x", True)]
    assert (
        warehouse.read(TABLE).dtypes == [("other", "double")]
        and warehouse.read(TABLE).isEmpty()
    )


def test_snapshots_use_zstd_compression(spark, warehouse, tmp_path):
    warehouse.replace(TABLE, spark.range(9))
    warehouse.replace(TABLE, spark.range(9), bucket_by="id")
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_only_logged_snapshots_can_be_read(spark, warehouse):
    with pytest.raises(SnapshotNotFoundError):
        warehouse.read(TABLE)
    warehouse.replace(TABLE, spark.range(1))
    with pytest.raises(SnapshotNotFoundError):
        warehouse.read(TABLE, 1)


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(TABLE, spark.range(1))
    with pytest.raises(PySparkException, match="made-up failure"):
        warehouse.replace(
            TABLE,
            spark.range(99).selectExpr(
                "IF(id < 98, id, raise_error('made-up failure')) id"
            ),
        )
    assert warehouse.snapshot_ids(TABLE) == [0] and collect_tuples(
        warehouse.read(TABLE)
    ) == [(0,)]


def test_writes_are_idempotent_per_run_id(spark, warehouse):
    for run_id in ("monday", "tuesday", "monday"):
        warehouse.append(TABLE, spark.range(3), run_id=run_id)
    assert warehouse.replace(TABLE, spark.range(50), run_id="monday").snapshot_id == 0
    assert warehouse.snapshot(TABLE).n_rows == warehouse.read(TABLE).count() == 6


def test_duplicate_snapshot_commit_is_rejected(spark, warehouse):
    with pytest.raises(FileExistsError):
        warehouse.log_snapshot(warehouse.replace(TABLE, spark.range(1), run_id="first"))


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.append(TABLE, spark.range(1))
    with pytest.raises(ValueError, match="Cannot append"):
        warehouse.append(TABLE, spark.range(1).selectExpr("string(id) AS id"))


def test_table_name_cannot_cause_path_traversal(spark, warehouse, tmp_path):
    name = "bronze.feed_../../../é [1]*"
    warehouse.replace(name, spark.range(2))
    assert warehouse.read(name).count() == 2
    assert [path.name for path in tmp_path.iterdir()] == ["warehouse"]
    with pytest.raises(ValueError, match="<layer>.<table>"):
        warehouse.replace("bronze...", spark.range(1))


def test_run_log_provides_history_and_lineage(spark, warehouse):
    assert warehouse.run_log().isEmpty()
    warehouse.replace("bronze.raw", spark.range(5), ["delivery"])
    warehouse.replace("bronze.raw", spark.range(3), ["delivery"])
    warehouse.replace(TABLE, spark.range(2), ["bronze.raw"])
    history_df = snapshot_history(warehouse.run_log()).filter("written_at IS NOT NULL")
    assert collect_tuples(history_df, "table_name", "snapshot_id", "row_change") == [
        ("bronze.raw", 0, None),
        ("bronze.raw", 1, -2),
        (TABLE, 0, None),
    ]
    assert (TABLE, "delivery", 2, True) in collect_tuples(
        table_lineage(warehouse.run_log())
    )


def test_keyed_table_compaction_preserves_rows(spark, warehouse):
    table = KeyedTable(warehouse, TABLE, ["key"], ["-version"], fold_every=3)
    for version in (2, 5, 1, 4, 3):
        table.upsert(
            create_literal_df(
                spark, [(None, version), (version % 2, version)], "key int, version int"
            )
        )
    assert collect_tuples(table.read()) == [(0, 4), (1, 5), (None, 5)]
    assert warehouse.snapshot(TABLE).n_writes == 2


def test_all_readers_and_run_log_report_one_row_per_key(spark, tmp_path, capsys):
    warehouse = NamedWarehouse(spark, str(tmp_path / "odd [1] 'root'"), prefix="keyed_")
    table = KeyedTable(warehouse, TABLE, ["key"], ["-version"])
    for version in range(1, 18):
        batch = [(None, version), (None, 0), (version % 3, version)]
        table.upsert(
            create_literal_df(spark, batch, "key int, version int"), run_id=str(version)
        )
        if version in (2, 16, 17):
            latest = sorted((v % 3, v) for v in range(max(version - 2, 1), version + 1))
            assert collect_tuples(warehouse.read(TABLE)) == [*latest, (None, version)]
            assert collect_tuples(spark.table("keyed_silver.things")) == [
                *latest,
                (None, version),
            ]
            assert warehouse.snapshot(TABLE).n_rows == len(latest) + 1
            main(["show", "--warehouse", warehouse.root, TABLE])
            assert capsys.readouterr().out.count("NULL") == 1
    assert collect_tuples(warehouse.read(TABLE, 1)) == [(1, 1), (2, 2), (None, 2)]


def test_sql_name_resolves_to_latest_snapshot(spark, warehouse):
    for name in ("bronze.feed_a", "bronze.feed_A", "bronze.feed_a"):
        warehouse.append(name, spark.range(2))
    named_warehouse = NamedWarehouse(spark, warehouse.root, prefix="named_")
    assert spark.table("named_bronze.feed_a").count() == 4
    assert spark.table(named_warehouse.sql_name("bronze.feed_A")).count() == 2

    named_warehouse.replace(
        "bronze.feed_a", spark.range(1).selectExpr("'x' AS `other name.`")
    )
    assert spark.sql("SELECT * FROM named_bronze.feed_a").first().asDict() == {
        "other name.": "x"
    }
    table_names = collect_tuples(spark.sql("SHOW TABLES IN named_bronze"), "tableName")
    assert table_names == [("feed__41_",), ("feed_a",)]
    assert warehouse.read("bronze.feed_a", 0).count() == 2
