"""Store token ids as frequency ranks encoded with Stream VByte, so that most take one byte.

A token folder contains three Parquet tables, which Spark commits safely on any file system:

``vocabulary``  ``rank``, ``token_id`` and ``n``, in descending order of frequency.
``shards``      one row per document, in order: ``doc_id``, ``shard``, ``offset`` (token offset
                within the shard), ``n_tokens``, and the ranks as ``control`` and ``data`` bytes.
``index``       ``shard`` and ``shard_start`` (token count of all earlier shards). Written last.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.frames import text_or_empty
from skyledger.llm.kernels import stream_vbyte
from skyledger.llm.kernels.arrays import (
    binary_array,
    get_buffer_and_offsets,
    list_array,
    lengths_to_offsets,
    slice_batches,
)
from skyledger.llm.kernels.tokenizing import Encoder, supports_wordwise_encoding
from skyledger.operators.frames import create_literal_df
from skyledger.operators.staging import new_scratch_path, stage

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ENCODE_BATCH_BYTES = 4 * 1024 * 1024
_SHARD_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, control binary, data binary"
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    order: Sequence[Column] = (),
    tokens_per_shard: int = 16_000_000,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write to ``folder``, which must be new.

    ``tokenizer_file`` is read on the driver and broadcast; it defaults to ``DEFAULT_TOKENIZER`` in
    the ``TOKENIZER_DIR`` directory. Documents are sorted by ``order``, then ``doc_id`` with nulls
    first, then text hash. A null or empty text produces only the end id. Rows are not
    deduplicated. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = Path(path).read_text("utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_type = np.min_scalar_type(vocab_size - 1)

    sort_keys = [*order, docs["doc_id"], F.xxhash64(text_or_empty(docs))]
    keyed_df = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.struct(*(key.alias(f"key_{i}") for i, key in enumerate(sort_keys))).alias(
            "place"
        ),
        F.make_valid_utf8(text_or_empty(docs)).alias("text"),
    )
    tokenize = partial(
        _tokenize,
        tokenizer_json=spark.sparkContext.broadcast(tokenizer_json),
        by_word=supports_wordwise_encoding(tokenizer_json),
        end_id=end_id,
        id_type=id_type,
    )
    # Ranks depend on corpus-wide counts, so stage the token ids in a compressed table first.
    staging_path = new_scratch_path(spark, "token-ids")
    schema = keyed_df.select("doc_id", "place").schema.add("ids", "binary")
    _save(keyed_df.mapInArrow(tokenize, schema), staging_path)
    tokenized_df = spark.read.parquet(staging_path)

    counts = _count_ids(tokenized_df, vocab_size, id_type)
    ids_by_rank = np.argsort(-counts, kind="stable")
    vocabulary = pa.table(
        {
            "rank": np.arange(vocab_size),
            "token_id": ids_by_rank,
            "n": counts[ids_by_rank],
        }
    )
    _save(spark.createDataFrame(vocabulary).coalesce(1), f"{folder}/vocabulary")

    n_shards = max(
        -(-int(counts.sum()) // tokens_per_shard), spark.sparkContext.defaultParallelism
    )
    sorted_df = tokenized_df.repartitionByRange(n_shards, "place").sortWithinPartitions(
        "place"
    )
    pack = partial(
        _pack, ranks=np.argsort(ids_by_rank).astype(np.uint32), id_type=id_type
    )
    _save(sorted_df.drop("place").mapInArrow(pack, _SHARD_SCHEMA), f"{folder}/shards")

    shards = spark.read.parquet(f"{folder}/shards")
    sizes = sorted(shards.groupBy("shard").sum("n_tokens").collect())
    shard_starts = zip(
        (shard for shard, _ in sizes), accumulate((n for _, n in sizes), initial=0)
    )
    index = create_literal_df(spark, shard_starts, "shard int, shard_start long")
    _save(index.coalesce(1), f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds the original token ids as an array or, if ``as_bytes`` is set, as packed
    little-endian unsigned 32-bit integers.
    """
    vocabulary = spark.read.parquet(f"{folder}/vocabulary").toArrow().sort_by("rank")
    unpack = partial(
        _unpack,
        token_ids=vocabulary["token_id"].to_numpy().astype("<u4"),
        as_bytes=as_bytes,
    )
    ids_type = "binary" if as_bytes else "array<int>"
    documents = spark.read.parquet(f"{folder}/shards").mapInArrow(
        unpack, f"doc_id long, shard int, offset long, n_tokens long, ids {ids_type}"
    )
    index = stage(spark.read.parquet(f"{folder}/index"))
    return documents.join(index.hinted, "shard").selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
    )


def _save(df: DataFrame, path: str) -> None:
    write_options = {
        "parquet.block.size": 16 * 1024 * 1024,
        "parquet.enable.dictionary": False,
    }
    df.write.options(**write_options).parquet(path, compression="zstd")


def _count_ids(
    tokenized_df: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            local_counts += np.bincount(
                np.frombuffer(get_buffer_and_offsets(batch["ids"])[0], id_type),
                None,
                vocab_size,
            )
        yield pa.record_batch(
            {
                "token_id": np.flatnonzero(local_counts),
                "n": local_counts[local_counts > 0],
            }
        )

    partial_counts = tokenized_df.select("ids").mapInArrow(
        count_tokens, "token_id long, n long"
    )
    token_ids, totals = partial_counts.groupBy("token_id").sum("n").toArrow().columns
    counts = np.zeros(vocab_size, np.int64)
    counts[token_ids.to_numpy()] = totals.to_numpy()
    return counts


def _tokenize(
    batches: Iterable[pa.RecordBatch],
    tokenizer_json: Broadcast,
    by_word: bool,
    end_id: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_batches(batches, max_bytes=_ENCODE_BATCH_BYTES):
        encoder = encoder or Encoder(tokenizer_json.value, by_word)
        ids, offsets = encoder.encode(batch["text"])
        ids_with_eos = np.insert(ids.astype(id_type), offsets[1:], end_id)
        packed = binary_array(
            ids_with_eos, (offsets + np.arange(len(offsets))) * id_type.itemsize
        )
        yield batch.drop_columns("text").append_column("ids", packed)


def _pack(
    batches: Iterable[pa.RecordBatch], ranks: np.ndarray, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    n_written = 0
    for batch in slice_batches(batches, "ids"):
        ids, byte_offsets = get_buffer_and_offsets(batch["ids"])
        offsets = byte_offsets // id_type.itemsize
        token_ranks = ranks.take(np.frombuffer(ids, id_type))
        control, data = stream_vbyte.encode(token_ranks, np.diff(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard, np.int32),
                "offset": n_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "control": control,
                "data": data,
            }
        )
        n_written += offsets[-1]


def _unpack(
    batches: Iterable[pa.RecordBatch], token_ids: np.ndarray, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        counts = batch["n_tokens"].to_numpy()
        ids = token_ids.take(
            stream_vbyte.decode(batch["control"], batch["data"], counts)
        )
        offsets = lengths_to_offsets(counts)
        column = (
            binary_array(ids, 4 * offsets)
            if as_bytes
            else list_array(ids.view("i4"), offsets)
        )
        yield batch.drop_columns(["control", "data"]).append_column("ids", column)
