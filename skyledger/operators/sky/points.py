"""A DataFrame wrapper for records with sky coordinates."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from skyledger.functions.sphere import is_valid_position_sql, unit_vector_sql

SEPARATION = "separation_arcsec"


@dataclass(frozen=True)
class SkyPoints:
    """A DataFrame together with the names of its key and coordinate columns.

    Distance ties are broken by ``key``, nulls last. Spatial joins return the columns of both
    sides, so the two must not share a column name and should hold only columns needed downstream.
    """

    rows: DataFrame
    key: str
    ra: str
    dec: str

    @property
    def position(self) -> tuple[str, str]:
        """The right ascension and declination column names."""
        return self.ra, self.dec

    @property
    def is_usable(self) -> str:
        """The SQL predicate for a valid position on the sphere."""
        return is_valid_position_sql(self.ra, self.dec)

    def usable_rows(self) -> DataFrame:
        """Return the rows whose position is valid for matching."""
        return self.rows.filter(self.is_usable)

    def vector_columns(self, prefix: str) -> list[str]:
        """Return select expressions for the unit vector components, named ``<prefix><axis>``."""
        vector = unit_vector_sql(self.ra, self.dec)
        return [f"{component} AS {prefix}{axis}" for axis, component in vector.items()]

    def with_rows(self, df: DataFrame) -> SkyPoints:
        """Return a copy that wraps ``df``, with the same key and coordinate column names."""
        return replace(self, rows=df)
