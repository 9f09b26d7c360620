"""Token ids from the ``tokenizers`` library, encoding each distinct word only once."""

from __future__ import annotations

import json
import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyledger.llm.kernels.arrays import (
    binary_array,
    get_buffer_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

# The word cache is cleared when it exceeds this size. Frequent words are quickly cached again.
MEMO_BYTES = 8 * 1024 * 1024

_BLANKS, _STOPS = b" \n", b".,"
_MAY_START_PIECE = bytes(byte in _BLANKS + _STOPS for byte in range(256))
# Latin or Cyrillic letters with an optional leading space. The pre-tokenizer never splits these.
_PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+\z"
# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = np.arange(256, dtype="<u2")
_BYTE_SYMBOLS[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))


def supports_wordwise_encoding(tokenizer_json: str) -> bool:
    """Return whether encoding word by word always gives the same ids as encoding the full text.

    Each word includes its leading whitespace. This holds for byte-level BPE with the default split
    pattern and no other options that affect tokenization.
    """
    spec = json.loads(tokenizer_json)
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    return (
        not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not model.get("dropout")
        and all(
            re.fullmatch(r"<[^\s.,]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in spec.get("added_tokens", [])
        )
    )


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        if not self._by_word:
            ids = [
                np.array(self._text_ids(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

        data, text_offsets = get_buffer_and_offsets(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        cache_indices = self._remember(binary_array(data, boundaries))
        starts = self._offsets.take(cache_indices)
        counts = self._offsets.take(cache_indices + 1) - starts
        offsets = lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)]
        return self._memo.take(concat_ranges(starts, counts)), offsets

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._memo, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of every word."""
        if self._words.nbytes > MEMO_BYTES:
            self._forget()
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids, offsets = self._encode_words(
            encoded.dictionary[n_cached:].view(pa.string())
        )
        self._words = encoded.dictionary
        self._offsets = np.concatenate([self._offsets, len(self._memo) + offsets[1:]])
        self._memo = np.concatenate([self._memo, ids])
        return encoded.indices[n_cached:].to_numpy().astype(np.intp)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, passing plain ones directly to BPE to skip most of the library overhead."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        data, bounds = get_buffer_and_offsets(words)
        symbols = (
            _BYTE_SYMBOLS.take(np.frombuffer(data, np.uint8))
            .tobytes()
            .decode("utf-16-le")
        )
        ids = array("I")
        offsets = [0]
        bpe_tokenize = self._tokenizer.model.tokenize
        for plain, (start, end) in zip(is_plain.tolist(), pairwise(bounds.tolist())):
            if plain:
                ids.fromlist([token.id for token in bpe_tokenize(symbols[start:end])])
            else:
                ids.fromlist(self._text_ids(data[start:end].decode()))
            offsets.append(len(ids))
        return np.frombuffer(ids, np.uint32), np.array(offsets)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the pre-tokenizer always splits, regardless of wider context.

    These are text boundaries, spaces or line feeds after non-whitespace, periods or commas after a
    letter, and letters after a single line feed.
    """
    padded = np.frombuffer(bytes(3) + data + bytes(1), np.uint8)
    pos = np.flatnonzero(np.frombuffer(data.translate(_MAY_START_PIECE), bool))
    prev3, prev2, prev1, current, following = (padded[n:].take(pos) for n in range(5))
    # All non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes) in UTF-8.
    may_be_space = (prev1 <= ord(" ")) | (prev2 == 0xC2) | (prev3 - 0xE1 < 3)
    # Characters with lead byte C3 are letters, except for the multiplication and division signs.
    is_letter = _is_ascii_letter(prev1) | ((prev2 == 0xC3) & (prev1 | 0x20 != 0xB7))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[pos] = np.where(current <= ord(" "), ~may_be_space, is_letter)
    is_boundary[
        pos[is_boundary[pos] & (current == ord("\n")) & _is_ascii_letter(following)] + 1
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_ascii_letter(codes: np.ndarray) -> np.ndarray:
    return (codes | 0x20) - ord("a") < 26
