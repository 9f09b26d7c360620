"""Command-line interface for running jobs and inspecting warehouse tables."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import functions as F

from skyledger.catalogue.releases import SEED_VERSION
from skyledger.operators.quality import QualityGateError
from skyledger.operators.schema import MissingColumnsError, ColumnMapping
from skyledger.plans import backfill, ingest, quarantine
from skyledger.plans.bronze import read_export, refresh_bronze
from skyledger.plans.catalogue_run import refresh_silver, run_catalogue
from skyledger.plans.config import ObservationExport, ReleaseFolder, Rules
from skyledger.plans.deliveries import append_delivery
from skyledger.plans.gold import GoldStage, StaleMatchesError
from skyledger.plans.saved_reports import SavedRun, run_counts
from skyledger.reports.run_log import snapshot_history, table_lineage
from skyledger.session import build_session
from skyledger.sources.named_tables import NamedWarehouse
from skyledger.sources.warehouse import SnapshotNotFoundError, Warehouse

log = logging.getLogger("skyledger")

# Expected data errors. The command exits with an error message rather than a traceback.
_EXPECTED_FAILURES = (
    FileNotFoundError,
    MissingColumnsError,
    QualityGateError,
    SnapshotNotFoundError,
    StaleMatchesError,
    ingest.IngestError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(Warehouse(build_session(args.master), args.warehouse), args)
    except _EXPECTED_FAILURES as exc:
        log.error("%s", exc)
        return 1
    return 0


def _run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the bronze, silver and gold stages in order."""
    run_catalogue(
        warehouse,
        _build_observation_export(args),
        _build_release_folder(args),
        args.feed,
        _build_rules(args),
        run_id=args.run_id,
    )


def _bronze(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the observations into bronze, along with the feed's latest release if it is new."""
    refresh_bronze(
        warehouse,
        _build_observation_export(args),
        _build_release_folder(args),
        args.feed,
        datetime.now(UTC),
        args.run_id,
    )


def _silver(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Validate the saved bronze tables, apply the quality gate, deduplicate and cross-match."""
    refresh_silver(warehouse, args.feed, _build_rules(args), args.run_id)


def _gold(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish a gold snapshot from the saved silver tables."""
    GoldStage(warehouse, _build_rules(args), args.run_id).refresh()


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the latest reachable release of every feed in a folder."""
    ingest.ingest_releases(
        warehouse, _build_release_folder(args), datetime.now(UTC), run_id=args.run_id
    )


def _catch_up(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Repeat ingestion until every feed is up to date."""
    ingest.catch_up(warehouse, _build_release_folder(args), datetime.now(UTC))


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load every release in a folder into the history table, and list the rejected files."""
    rejected = backfill.backfill_releases(
        warehouse, args.releases, multiline=args.multiline_releases
    )
    rejected.show(args.rows, truncate=False)


def _quarantine(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load every release in a folder, quarantine malformed records, and print per-file counts."""
    counts = quarantine.load_with_quarantine(warehouse, args.releases)
    counts.orderBy("file_name").show(args.rows, truncate=False)


def _deliver(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append an incremental delivery of observations to the bronze, silver and match tables."""
    delivery = read_export(warehouse.spark, _build_observation_export(args))
    append_delivery(warehouse, delivery, args.delivery_id, _build_rules(args))


def _dry_run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the filled redshifts that a release would add, remove or update, without saving."""
    release = ingest.read_versioned_release(
        warehouse.spark, args.release, "trial", args.multiline_releases
    )
    changes = SavedRun(warehouse, rules=_build_rules(args)).try_release(release)
    changes.orderBy("id_new").show(args.rows, truncate=False)


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print a report on the saved tables of a past run, or the counts of all runs."""
    run = SavedRun(warehouse, args.snapshot, _build_rules(args))
    reports = {
        "runs": lambda: run_counts(warehouse, _build_rules(args)).orderBy("run_no"),
        "coverage": run.coverage,
        "sources": run.sources,
        "retention": run.retention,
    }
    reports[args.report]().show(args.rows, truncate=False)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a SQL statement with all tables registered by name, such as SHOW TABLES IN gold."""
    named_warehouse = NamedWarehouse(warehouse.spark, warehouse.root)
    named_warehouse.spark.sql(args.statement).show(args.rows, truncate=False)


def _show(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print a table's schema and its first rows."""
    df = warehouse.read(args.table, args.snapshot).filter(args.where)
    df.printSchema()
    (df.orderBy(*args.order_by) if args.order_by else df).show(args.rows)


def _history(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the snapshots of one table or all tables, newest first."""
    entries = warehouse.run_log()
    if args.table:
        entries = entries.filter(
            F.col("table_name") == warehouse.snapshot(args.table).table_name
        )
    history = snapshot_history(entries)
    history.orderBy("written_at", ascending=False).show(args.rows, truncate=False)


def _lineage(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the upstream lineage of every table."""
    lineage = table_lineage(warehouse.run_log())
    lineage.orderBy("table_name", "depth", "upstream_name").show(
        args.rows, truncate=False
    )


def _build_observation_export(args: argparse.Namespace) -> ObservationExport:
    return ObservationExport(
        args.observations,
        args.schema,
        dict(args.rename),
        multiline=not args.split_csv,
        infer_types=args.infer_types,
        includes_deliveries=args.includes_delivery,
    )


def _build_release_folder(args: argparse.Namespace) -> ReleaseFolder:
    return ReleaseFolder(args.releases, args.seed_version, args.multiline_releases)


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(
        gate_pct=args.gate_pct,
        secure_grade=args.secure_grade,
        match_radius_arcsec=args.match_radius,
        one_match_per_source=args.one_match_per_source,
        names=ColumnMapping(dict(args.own_name)),
    )


def _build_operand_parser(name: str, **options: object) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(name, **options)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    (
        common,
        export,
        releases,
        multiline,
        feed,
        rules,
        resume,
        display,
        table,
        snapshot,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(10))
    common.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    export.add_argument(
        "--observations", required=True, help="the observation CSV file or folder"
    )
    export.add_argument(
        "--schema", help="column types such as 'srcid bigint'; the rest is text"
    )
    export.add_argument(
        "--infer-types", action="store_true", help="at the price of a second pass"
    )
    export.add_argument(
        "--includes-delivery", action="append", default=[], metavar="DELIVERY_ID"
    )
    export.add_argument(
        "--rename", nargs=2, action="append", default=[], metavar=("HEADER", "NAME")
    )
    export.add_argument("--split-csv", action="store_true", help="no cell spans lines")
    releases.add_argument(
        "--releases", required=True, help="the folder of release files"
    )
    releases.add_argument(
        "--seed-version", default=SEED_VERSION, help="where a new feed starts"
    )
    multiline.add_argument(
        "--multiline-releases", action="store_true", help="cells may span lines"
    )
    feed.add_argument(
        "--feed", required=True, help="the feed that supplies the spectra"
    )
    rules.add_argument("--gate-pct", type=float, default=Rules.gate_pct)
    rules.add_argument("--secure-grade", type=int, default=Rules.secure_grade)
    rules.add_argument(
        "--match-radius",
        type=float,
        default=Rules.match_radius_arcsec,
        metavar="ARCSEC",
    )
    rules.add_argument("--one-match-per-source", action="store_true")
    rules.add_argument(
        "--own-name", nargs=2, action="append", default=[], metavar=("NAME", "HEADER")
    )
    resume.add_argument(
        "--run-id", help="give the same id again to resume a run that stopped"
    )
    display.add_argument("--rows", type=int, default=30, help="how many rows to print")
    table.add_argument("table", help="such as gold.observations")
    snapshot.add_argument(
        "--snapshot", type=int, help="the version to read; by default the latest"
    )
    table.add_argument(
        "--where", default="true", help="a SQL condition, such as has_filled_gap"
    )
    table.add_argument("--order-by", nargs="+", metavar="COLUMN")
    report = _build_operand_parser(
        "report", choices=["runs", "coverage", "sources", "retention"]
    )

    parser = argparse.ArgumentParser(
        prog="skyledger", description="Curate sky catalogues on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, action, parent_parsers in (
        ("run", _run, [export, releases, multiline, feed, rules, resume]),
        ("bronze", _bronze, [export, releases, multiline, feed, resume]),
        ("silver", _silver, [feed, rules, resume]),
        ("gold", _gold, [rules, resume]),
        ("deliver", _deliver, [_build_operand_parser("delivery_id"), export, rules]),
        ("ingest", _ingest, [releases, multiline, resume]),
        ("catch-up", _catch_up, [releases, multiline]),
        ("backfill", _backfill, [releases, multiline, display]),
        ("quarantine", _quarantine, [releases, display]),
        (
            "dry-run",
            _dry_run,
            [_build_operand_parser("release"), multiline, rules, display],
        ),
        ("show", _show, [table, snapshot, display]),
        ("sql", _sql, [_build_operand_parser("statement"), display]),
        ("report", _report, [report, snapshot, rules, display]),
        ("history", _history, [_build_operand_parser("table", nargs="?"), display]),
        ("lineage", _lineage, [display]),
    ):
        subparser = subparsers.add_parser(
            name, parents=[common, *parent_parsers], help=action.__doc__
        )
        subparser.set_defaults(action=action)
    return parser
