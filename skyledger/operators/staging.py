"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from skyledger.functions.sql_text import quoted

# Higher than Spark's own threshold, which has to allow for inaccurate size estimates.
BROADCAST_LIMIT_BYTES = 64 * 1024**2
BROADCAST_LIMIT_SETTING = "spark.skyledger.maxBroadcastBytes"

# A broadcast table uses several times its data size in memory, and a plan may hold several at once.
_HEAP_BYTES_PER_BROADCAST_BYTE = 64
_WORD_BYTES = 8


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with size statistics, used to decide whether a join can broadcast it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    metrics: dict[str, Any] = field(default_factory=dict)

    def reduced_to(self, subset_df: DataFrame) -> SizedFrame:
        """Wrap a subset of the rows or columns, keeping this size as an upper bound."""
        return SizedFrame(subset_df, self.n_rows, self.n_bytes)

    @property
    def fits_broadcast(self) -> bool:
        """Whether broadcasts are enabled and the data is within the session's limit."""
        spark = self.rows.sparkSession
        if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
            return False
        return self.n_bytes <= get_broadcast_limit(spark)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it fits. Intended for joins without hot keys."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum data size of a single broadcast, in bytes."""
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    default = min(BROADCAST_LIMIT_BYTES, heap_bytes // _HEAP_BYTES_PER_BROADCAST_BYTE)
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(default)))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialise the DataFrame and truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, **metrics: str) -> SizedFrame:
    """Checkpoint the DataFrame, collecting its size and any SQL aggregates in the same pass."""
    row_bytes_sql = " + ".join(
        _size_in_bytes_sql(quoted(f.name), f.dataType) for f in rows.schema
    )
    metric_exprs = {
        "n_rows": "count(*)",
        "n_bytes": f"coalesce(sum({row_bytes_sql}), 0)",
        **metrics,
    }
    observation = Observation()
    aggregates = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in metric_exprs.items()
    ]
    checkpointed_df = checkpoint(rows.observe(observation, *aggregates))
    observed = dict(observation.get)
    return SizedFrame(
        checkpointed_df, observed.pop("n_rows"), observed.pop("n_bytes"), observed
    )


def _size_in_bytes_sql(expr: str, data_type: DataType) -> str:
    """Return SQL estimating a value's size in bytes: one word plus any variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        payload_size = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        payload_size = " + ".join(
            _size_in_bytes_sql(f"{expr}.{quoted(f.name)}", f.dataType)
            for f in data_type
        )
    elif isinstance(data_type, ArrayType):
        element_size = _size_in_bytes_sql("_item", data_type.elementType)
        payload_size = (
            f"aggregate({expr}, 0L, (_total, _item) -> _total + {element_size})"
        )
    elif isinstance(data_type, MapType):
        payload_size = f"octet_length(to_json({expr}))"
    else:
        return str(_WORD_BYTES)
    return f"({_WORD_BYTES} + coalesce({payload_size}, 0L))"
