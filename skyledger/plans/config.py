"""Configuration for pipeline inputs and processing rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from skyledger.catalogue.matches import MATCH_RADIUS_ARCSEC
from skyledger.catalogue.observations import OBSERVATION_CHECKS
from skyledger.catalogue.releases import SEED_VERSION
from skyledger.catalogue.spectra import SECURE_GRADE
from skyledger.operators.quality import GATE_THRESHOLD_PCT, Check
from skyledger.operators.schema import ColumnMapping


@dataclass(frozen=True)
class ObservationExport:
    """Location and read options for observation CSV files with a header row.

    Each file is read once, and columns are strings unless declared in ``schema``. ``infer_types``
    infers types in a second pass instead. ``column_names`` renames columns permanently; to keep
    the original names, use ``Rules.names``. ``includes_deliveries`` lists the appended deliveries
    already contained in this export, so that they are not counted twice.
    """

    path: str
    schema: StructType | str | None = None
    column_names: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = True
    infer_types: bool = False
    includes_deliveries: Sequence[str] = ()


@dataclass(frozen=True)
class ReleaseFolder:
    """A folder of ``<feed>_v<major>.<minor>.csv.gz`` files.

    A feed that has no watermark yet starts at ``seed_version``. With ``multiline``, quoted fields
    may contain line breaks.
    """

    path: str
    seed_version: str = SEED_VERSION
    multiline: bool = False


@dataclass(frozen=True)
class Rules:
    """Thresholds for the silver and gold stages. ``gate_pct=None`` disables the quality gate.

    Stored observations keep the user's column ``names``, while checks use the standard names.
    """

    checks: Sequence[Check] = OBSERVATION_CHECKS
    gate_pct: float | None = GATE_THRESHOLD_PCT
    secure_grade: int = SECURE_GRADE
    match_radius_arcsec: float = MATCH_RADIUS_ARCSEC
    one_match_per_source: bool = False
    names: ColumnMapping = ColumnMapping()
