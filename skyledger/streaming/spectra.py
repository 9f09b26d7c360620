"""Streaming jobs for raw spectra."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.catalogue.matches import SourceMatcher
from skyledger.catalogue.spectra import select_primary_spectra, filter_secure_spectra
from skyledger.operators.keys import get_first_per_key
from skyledger.operators.sky import SEPARATION
from skyledger.plans.config import Rules
from skyledger.streaming.runner import StreamSink


def track_primaries(
    raw: DataFrame, sink: StreamSink, rules: Rules = Rules()
) -> StreamingQuery:
    """Upsert each object's primary spectrum, keyed by ``objid``.

    The state store holds one row per object: the current best spectrum and a count.
    """
    return sink.upsert(select_primary_spectra(raw, rules.secure_grade), ["objid"])


def match_arrivals(
    raw: DataFrame, matcher: SourceMatcher, sink: StreamSink, rules: Rules = Rules()
) -> StreamingQuery:
    """Append each secure spectrum exactly once, with its cross-matched source if any."""
    return sink.append(_select_secure_spectra(raw, rules), matcher.match)


def raise_gap_alerts(
    raw: DataFrame, matcher: SourceMatcher, sink: StreamSink, rules: Rules = Rules()
) -> StreamingQuery:
    """Append one alert per source the first time a secure spectrum provides its missing redshift.

    The matcher's sources must include ``n_gap_rows``. The alerts table is the only state.
    """

    def build_new_alerts(batch_df: DataFrame) -> DataFrame:
        candidates_df = matcher.match(batch_df).filter("n_gap_rows > 0")
        nearest_df = get_first_per_key(
            candidates_df, ["id_new"], [SEPARATION, "objid", "file", "zgrade"]
        )
        alerts_df = nearest_df.select("id_new", "n_gap_rows", "objid", "file", "zgrade")
        if not sink.warehouse.exists(sink.table):
            return alerts_df
        return alerts_df.join(sink.read(), "id_new", "left_anti")

    return sink.append(
        _select_secure_spectra(raw, rules).filter("zgrade > 0"), build_new_alerts
    )


def _select_secure_spectra(raw: DataFrame, rules: Rules) -> DataFrame:
    return filter_secure_spectra(raw, rules.secure_grade).select(
        "objid", "file", "zgrade", "ra", "dec"
    )
