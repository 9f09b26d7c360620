"""Generate a small synthetic dataset of edge cases for the tests.

Covers sky fields at both poles and across the 0/360 RA wraparound, coincident and chained sources,
skewed keys (one source and one object each account for a third of their table), duplicate rows,
and dirty values in nearly every column.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import (
    ARCSEC,
    INF,
    NAN,
    DEFAULT_OBSERVATION,
    RELEASE_HEADER,
    DEFAULT_SPECTRUM,
)

_DIRTY_VALUES = {
    float: [None, NAN, INF, -INF, -99.0, 0.0],
    str: [None, "nan", " 3 ", "1,5", "1d", "3e0", "é", 'say "hi"\\', "a\nb", "🔭", "￮"],
    int: [None, 2**53 + 1, -5],
    datetime: [None],
}
_START = datetime(2023, 10, 1, tzinfo=UTC)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    sources = _generate_sources(rng)
    current_spectra = _spectra(rng, sources)
    files, lines = _generate_release_files(rng)
    tables = {
        "observations": _observations(rng, sources),
        "prior_sources": _generate_prior_sources(rng, sources),
        "spectra": current_spectra,
        "spectra_archive": _generate_archive(rng, current_spectra),
        "release_files": files,
        "release_lines": lines,
        "ingestion_watermark": _generate_watermarks(),
        "run_log": _generate_run_log(rng),
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def jitter_position(
    rng: random.Random, ra: float, dec: float, arcsec: float
) -> tuple[float, float]:
    """Add Gaussian noise to a sky position, using Cartesian coordinates to handle the poles."""
    ra, dec = math.radians(ra), math.radians(dec)
    centre = (math.cos(dec) * math.cos(ra), math.cos(dec) * math.sin(ra), math.sin(dec))
    x, y, z = (value + rng.gauss(0, math.radians(arcsec * ARCSEC)) for value in centre)
    return math.degrees(math.atan2(y, x)) % 360, math.degrees(
        math.atan2(z, math.hypot(x, y))
    )


def _corrupt_row(rng: random.Random, row: dict, rate: float) -> dict:
    return {
        name: (
            rng.choice(_DIRTY_VALUES[type(value)])
            if value is not None and rng.random() < rate
            else value
        )
        for name, value in row.items()
    }


def _generate_sources(rng: random.Random) -> dict[str, tuple[float, float]]:
    fields = [(0.0, 90.0), (0.0, -90.0), (0.0, -30.0), (150.0, 2.0)]
    positions = [
        jitter_position(rng, *field, rng.choice([0.7, 15]))
        for field in fields
        for _ in range(30)
    ]
    positions += [(40.0, 10 + step * 0.93 * ARCSEC) for step in range(25)]
    positions += [
        *positions[:40:5],
        (0.0, 90.0),
        (123.0, 90.0),
        (360.0, 5.0),
        (0.0, 5.0),
        (-0.25, 7.0),
    ]
    return {
        f"{rng.choice('SsÉ')}{n}": position
        for n, position in enumerate(rng.sample(positions, len(positions)))
    }


def _observations(rng: random.Random, sources: dict) -> list[dict]:
    source_ids = list(sources)
    redshifts = {
        source_id: rng.choice([-1.0, -1.0, 0.0, rng.uniform(0.1, 8)])
        for source_id in source_ids
    }
    rows = []
    for source_id in [
        *source_ids,
        *rng.choices(source_ids, k=450),
        *source_ids[:1] * 300,
    ]:
        ra, dec = (
            sources[source_id]
            if rng.random() > 0.02
            else jitter_position(rng, *sources[source_id], 0.3)
        )
        ra_peak, dec_peak = jitter_position(rng, ra, dec, 0.15)
        flux = rng.gauss(3, 2) * rng.choice([1] * 30 + [9, 40])
        noise = rng.choice([0.25, 0.5, 1.0])
        observed_at = _START + timedelta(
            days=rng.randrange(400), microseconds=rng.choice([-1, 0, 7])
        )
        row = DEFAULT_OBSERVATION | {
            "id_new": source_id,
            "srcid": 2**53 + rng.randrange(700),
            "ra_parent": ra,
            "dec_parent": dec,
            "ra_peak": ra_peak,
            "dec_peak": dec_peak,
            "band": rng.choice(["B6", "B6", "b6", "B7 "]),
            "projectid": f"P{rng.randrange(4)}",
            "flux_peak": flux,
            "noise": noise,
            "sn": f" {flux / noise:.4E}",
            "z_phot": rng.uniform(-1, 7),
            "zsp_best_avail": redshifts[source_id],
            "observed_at": observed_at,
            "delivered_at": observed_at + timedelta(days=rng.choice([0, 60, 61])),
        }
        rows.append(_corrupt_row(rng, row, 0.01))
    return rows + rng.sample(rows, 20)


def _generate_prior_sources(rng: random.Random, sources: dict) -> list[dict]:
    priors = {
        source_id: coords for source_id, coords in sources.items() if rng.random() > 0.1
    }
    priors |= {
        f"unseen-{source_id}": coords
        for source_id, coords in sources.items()
        if rng.random() < 0.2
    }
    rows = []
    for source_id, coords in priors.items():
        position = dict(
            zip(("ra_parent", "dec_parent"), jitter_position(rng, *coords, 0.06))
        )
        mags = [
            rng.choice([None, -99.0, NAN, 1e30, 24.0, 25.5])
            for _ in range(rng.choice([0, 6, 6, 7]))
        ]
        rows.append(
            {
                "id_new": source_id,
                **_corrupt_row(rng, position, 0.03),
                "mags": mags or None,
            }
        )
    return rows


def _spectra(rng: random.Random, sources: dict) -> list[dict]:
    source_positions = list(sources.values())
    object_positions = [
        jitter_position(
            rng, *rng.choice(source_positions), rng.choice([0.1, 0.1, 0.3, 4, 9e4])
        )
        for _ in range(200)
    ]
    rows = []
    for object_index in [*range(200), *rng.choices(range(200), k=150), *[0] * 170]:
        row = DEFAULT_SPECTRUM | {
            "objid": 2**53 + object_index,
            "ra": object_positions[object_index][0],
            "dec": object_positions[object_index][1],
            "file": f"{rng.choice('fFé')}{rng.randrange(3)}.fits",
            "root": f"mask-{round(object_positions[object_index][1] / 20)}",
            "grade": rng.choice(["3", "3.0", " 3", "3.9", "2", "3?"]),
            "zgrade": rng.choice([-1.0, 2.0, 2.01, rng.uniform(0.1, 9)]),
            "effexptm": rng.choice([100.0, 200.0]),
        }
        rows.append(_corrupt_row(rng, row, 0.03) | {"catalogue_version": "v5.0"})
    return rows + rng.sample(rows, 15)


def _generate_archive(rng: random.Random, current_spectra: list[dict]) -> list[dict]:
    return [
        _corrupt_row(rng, row, 0.02) | {"catalogue_version": version}
        for version in (
            "v4.9",
            "v4.10",
            "v3.11",
            "v4.011",
            "4.12",
            "v4.13\n",
            "current",
        )
        for row in rng.sample(current_spectra, 400)
    ]


def _generate_release_files(rng: random.Random) -> tuple[list[dict], list[dict]]:
    versions = {
        "gap": ["4.5", "4.7", "5.0"],
        "Gap": ["4.4"],
        "long_v2.x": [f"4.{minor}" for minor in range(5, 17)],
        "leap [1] 50%+": ["7.0", "7.1", "7.3", "8.0"],
        "_é:a/b": ["4.5", "5.0"],
        "stuck": ["5.1", "8.0", "4.05", "4.5.1"],
    }
    file_names = [
        f"{feed}_v{version}.csv.gz" for feed in versions for version in versions[feed]
    ]
    cells = [
        "",
        '""',
        "12.0",
        " 7 ",
        "1.5e2",
        "2.5",
        "-0.9",
        "9007199254740993",
        "1e30",
        "1e999",
        "nan",
    ]
    cells += ['"1,5"', '"a ""b"""', '""""', "TRUE", " no", "back\\", "#", "été"]
    files, raw_lines = [], []
    for file_name in [*file_names, "gap_v4.5.csv.gz.md5", "gap_V4.6.csv.gz"]:
        columns = RELEASE_HEADER.split(",") + rng.sample(
            ["remarks", "RA", "ra", '"a,b"', "x.y`"], 2
        )
        header = ",".join(rng.sample(columns, len(columns) - (rng.random() < 0.2)))
        published_at = _START + timedelta(days=rng.randrange(90))
        header_line = None if file_name == "gap_v5.0.csv.gz" else header
        files.append(
            {
                "file_name": file_name,
                "published_at": published_at,
                "header_line": header_line,
            }
        )
        for _ in range(rng.choice([0, 1, 2, 12, 12])):
            line = ",".join(rng.choices(cells, k=rng.choice([1, 5, 11, 11, 14])))
            raw_lines += [
                (file_name, rng.choice([line] * 8 + ["", " \t", ",,", header]))
            ] * rng.choice([1, 1, 2])
    lines = [
        {"line_id": n, "file_name": file_name, "line_text": text}
        for n, (file_name, text) in enumerate(raw_lines)
    ]
    return files, lines


def _generate_watermarks() -> list[dict]:
    rows = [
        ("gap", "4.4", _START),
        ("gap", "v4.3", None),
        ("Gap", "latest", None),
        ("stuck", None, _START),
        ("retired", "v10.2", None),
        (None, "v9.9", _START),
    ]
    checked_at = datetime(2030, 1, 1, tzinfo=UTC)
    return [
        {
            "source_name": feed,
            "version": version,
            "last_checked_at": checked_at,
            "last_ingested_at": ingested_at,
        }
        for feed, version, ingested_at in rows
    ]


def _generate_run_log(rng: random.Random) -> list[dict]:
    rows = []
    for table_index in [*range(40), *rng.choices(range(40), k=80), *[3] * 60]:
        upstream_tables = [f"t{(table_index + 1) % 25}"]
        rows.append(
            {
                "table_name": f"t{table_index}",
                "snapshot_id": rng.randrange(-2, 40),
                "written_at": _START + timedelta(days=rng.choice([0, 92, 93])),
                "n_rows": rng.choice([None, 0, 5, 80]),
                "inputs": rng.choice(
                    [upstream_tables] * 8
                    + [None, [], [None, f"t{table_index}", "outside", "outside"]]
                ),
            }
        )
    return rows
