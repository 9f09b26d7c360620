"""Builders for test DataFrames and files. Rows use valid defaults that tests can override."""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.frames import create_literal_df

ARCSEC = 1 / 3600
NAN, INF = float("nan"), float("inf")
NOW = datetime(2025, 7, 1, tzinfo=UTC)

DEFAULT_OBSERVATION = {
    "id_new": "A",
    "srcid": 1,
    "ra_parent": 150.0,
    "dec_parent": 2.0,
    "ra_peak": 150.0,
    "dec_peak": 2.0,
    "band": "B6",
    "frequency": 240.0,
    "projectid": "P1",
    "beam_maj": 1.0,
    "separation_prior": 0.1,
    "flux_peak": 5.0,
    "noise": 1.0,
    "sn": "5",
    "flux_aper": "6",
    "eflux_aper": 2.0,
    "z_phot": 2.0,
    "zsp_best_avail": -1.0,
    "file": "old.fits",
    "observed_at": datetime(2023, 3, 1, tzinfo=UTC),
    "delivered_at": datetime(2023, 3, 9, tzinfo=UTC),
    "remarks": "none",
}

DEFAULT_SPECTRUM = {
    "objid": 1,
    "ra": 150.0,
    "dec": 2.0,
    "file": "new.fits",
    "root": "mask-1",
    "valid": "True",
    "grade": "3",
    "zgrade": 2.0,
    "effexptm": 1000.0,
    "grating": "prism",
    "sn_median": 5.0,
    "remarks": "none",
    "catalogue_version": "v5.0",
}

RELEASE_HEADER = "objid,ra,dec,file,root,valid,grade,zgrade,effexptm"

_SQL_TYPES = {str: "string", int: "bigint", float: "double", datetime: "timestamp"}


def _table(spark: SparkSession, defaults: dict, overrides: Iterable[dict]) -> DataFrame:
    schema = ", ".join(
        f"{name} {_SQL_TYPES[type(value)]}" for name, value in defaults.items()
    )
    return create_literal_df(
        spark, [list({**defaults, **row}.values()) for row in overrides], schema
    )


def observations(spark: SparkSession, *overrides: dict) -> DataFrame:
    return _table(spark, DEFAULT_OBSERVATION, overrides)


def spectra(spark: SparkSession, *overrides: dict) -> DataFrame:
    return _table(spark, DEFAULT_SPECTRUM, overrides)


def make_release_line(objid: int, ra: float = 150.0, zgrade: float = 2.0) -> str:
    return f"{objid},{ra},2.0,s{objid}.fits,mask-1,True,3,{zgrade},1000"


def write_release(
    output_dir: Path, name: str, lines: Sequence[str], header: str = RELEASE_HEADER
) -> Path:
    output_dir.mkdir(exist_ok=True)
    path = output_dir / f"{name}.csv.gz"
    path.write_bytes(
        gzip.compress("".join(f"{line}\n" for line in [header, *lines]).encode())
    )
    return path


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting columns. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
