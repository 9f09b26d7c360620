"""Bloom filter pre-filtering for joins, so that only rows that may match are shuffled.

Results covering a few percent of a table exceed the broadcast limit long before a Bloom filter of
their keys does. The filter is a DataFrame of bit blocks, built and probed with built-in functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sql_text import quoted
from skyledger.operators.keys import aggregate
from skyledger.operators.staging import SizedFrame, get_broadcast_limit, checkpoint

# The false positive rate is about 1% at the maximum bits per key and about 50% at the minimum.
MOST_BITS_PER_KEY, LEAST_BITS_PER_KEY = 16, 2

_WORDS_PER_BLOCK = 16
_BITS_PER_BLOCK = 64 * _WORDS_PER_BLOCK
_BYTES_PER_BLOCK = 8 * (_WORDS_PER_BLOCK + 2)


class KeyFilterResult(NamedTuple):
    """A disjoint split of the input rows. Every row that has a match is in ``possible``."""

    possible: DataFrame
    unmatched: DataFrame


def split_by_keys(
    df: DataFrame, lookup: SizedFrame, keys: Sequence[str] | Mapping[str, Column]
) -> KeyFilterResult:
    """Split rows, without a shuffle, by whether their join key may be present in ``lookup``.

    ``keys`` names columns of both tables, or maps columns of ``lookup`` to expressions on ``df``.
    Key comparison is null-safe. Each output that is evaluated scans ``df`` once.

    The filter never exceeds the broadcast limit. All rows are returned as ``possible`` when a
    filter would not help: ``lookup`` can itself be broadcast, or has too many keys for that limit.
    """
    n_blocks = min(
        lookup.n_rows * MOST_BITS_PER_KEY // _BITS_PER_BLOCK + 1,
        get_broadcast_limit(df.sparkSession) // _BYTES_PER_BLOCK,
    )
    if (
        lookup.fits_broadcast
        or n_blocks * _BITS_PER_BLOCK <= lookup.n_rows * LEAST_BITS_PER_KEY
    ):
        return KeyFilterResult(df, df.filter(F.lit(False)))

    if not isinstance(keys, Mapping):
        keys = {name: df[quoted(name)] for name in keys}
    blocks = F.broadcast(_build_bloom_blocks(lookup.rows, list(keys), n_blocks))
    cast_keys = [
        value.cast(lookup.rows.schema[name].dataType) for name, value in keys.items()
    ]
    block, word, mask = _bloom_position(F.xxhash64(*cast_keys), n_blocks)
    is_set = (blocks["block"] == block) & (
        blocks["words"][word].bitwiseAND(mask) == mask
    )
    return KeyFilterResult(
        df.join(blocks, is_set, "left_semi"), df.join(blocks, is_set, "left_anti")
    )


def _build_bloom_blocks(
    lookup_df: DataFrame, keys: Sequence[str], n_blocks: int
) -> DataFrame:
    """Build the Bloom filter as one row per non-empty ``block``, with its 64-bit ``words``."""
    position = _bloom_position(F.xxhash64(*map(quoted, keys)), n_blocks)
    positions_df = lookup_df.select(*position).toDF("block", "word", "mask")
    words = ", ".join(
        f"bit_or(if(word = {n}, mask, 0L))" for n in range(_WORDS_PER_BLOCK)
    )
    return checkpoint(aggregate(positions_df, ["block"], words=f"array({words})"))


def _bloom_position(key_hash: Column, n_blocks: int) -> tuple[Column, Column, Column]:
    """Derive a key's block index, word index and three-bit mask from separate parts of its hash."""

    def extract_bits(offset: int, n_values: int) -> Column:
        return F.shiftrightunsigned(key_hash, offset) % n_values

    one = F.lit(1).cast("long")
    bits = [
        F.call_function("shiftleft", one, extract_bits(i, 64).cast("int"))
        for i in (0, 6, 12)
    ]
    word = extract_bits(18, _WORDS_PER_BLOCK).cast("int")
    return (
        extract_bits(22, n_blocks),
        word,
        reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    )
