"""Streaming file source and an exactly-once micro-batch sink for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.session import session_settings
from skyledger.sources.csv_files import CSV_DIALECT
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.warehouse import Warehouse

BatchStep = Callable[[DataFrame], DataFrame]


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    **options: object,
) -> DataFrame:
    """Read a directory as a file stream with an explicit schema and optional reader options.

    Avoid glob characters such as ``[`` in file names: each such name causes Spark's file source to
    read the other files in that micro-batch again.
    """
    if file_format == "csv":
        options = {**CSV_DIALECT, "multiLine": "true", **options}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(folder)
    )


@dataclass(frozen=True)
class StreamSink:
    """Streaming sink that writes to a warehouse table on a configurable trigger.

    ``trigger`` is passed to ``DataStreamWriter.trigger``. By default the query processes all
    available data and stops; ``{"processingTime": "1 minute"}`` keeps it running.

    Spark fixes an aggregation's state partition count when the query first starts, and every batch
    writes one file per partition. ``state_partitions`` overrides the session's partition count.
    """

    warehouse: Warehouse
    table: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )
    state_partitions: int | None = None

    def append(
        self, stream_df: DataFrame, transform: BatchStep | None = None
    ) -> StreamingQuery:
        """Append each micro-batch, applying ``transform`` first if provided."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            output_df = transform(batch_df) if transform else batch_df
            self.warehouse.append(self.table, output_df, run_id=_batch_name(batch_id))

        return self._start(stream_df, "append", write_batch)

    def upsert(self, aggregated_df: DataFrame, keys: Sequence[str]) -> StreamingQuery:
        """Upsert the rows of a streaming aggregation that changed in each micro-batch."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            self._keyed(keys).upsert(updates_df, run_id=_batch_name(batch_id))

        settings = {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        with session_settings(
            aggregated_df.sparkSession, settings if self.state_partitions else {}
        ):
            return self._start(aggregated_df, "update", write_batch)

    def read(self) -> DataFrame:
        """Read all rows written by ``append``."""
        return self.warehouse.read(self.table)

    def read_current(self, keys: Sequence[str]) -> DataFrame:
        """Read the latest row for each key written by ``upsert``."""
        return self._keyed(keys).read().drop("batch_id")

    def _keyed(self, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.warehouse, self.table, keys, ["-batch_id"])

    def _start(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            if self.warehouse.written_by(self.table, _batch_name(batch_id)):
                # A batch replayed after a crash must still execute so Spark can commit its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, batch_id)

        return (
            stream_df.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation",
                f"{self.warehouse.root}/stream_progress/{self.table}",
            )
            .trigger(**self.trigger)
            .foreachBatch(write_idempotently)
            .start()
        )


def _batch_name(batch_id: int) -> str:
    return f"stream-batch-{batch_id}"
