"""Normalisation of obfuscated text and lexicon matching with Aho-Corasick."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import ahocorasick
import numpy as np

from skyledger.llm.kernels.arrays import lengths_to_offsets, run_offsets

# Cyrillic, Greek and rare Latin homoglyphs, keyed by the ASCII letter they resemble.
HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвΒЬ",
    "c": "Ссϲ",
    "d": "ԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "q": "ԛ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "@": "a",
}

_SPACE, _INVISIBLE = ord(" "), 0
# Unicode planes after the first two hold ideographs and private-use characters, left unchanged.
_NORMALISED_CODE_POINTS = 0x20000


class TextNormaliser:
    """Normalises text to lower-case words, separated and surrounded by single spaces.

    Styled letters and homoglyphs are mapped to plain letters, and invisible characters are removed.
    Leetspeak digits are decoded when adjacent to a letter, and symbols when followed by one. Accents
    are preserved because they distinguish words in many languages.
    """

    def __init__(self):
        homoglyph_map = {
            glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
        }
        normalised = [
            _normalise_char(chr(code), homoglyph_map)
            for code in range(_NORMALISED_CODE_POINTS)
        ]
        self._table = np.array(normalised, np.uint32)
        self._letters = np.array(
            [ord(LEET_SUBSTITUTIONS.get(chr(c), chr(c))) for c in range(ord("A"))]
        )

    def apply(self, texts: Sequence[str]) -> tuple[str, np.ndarray]:
        """Return the normalised texts as one concatenated string, along with their offsets."""
        padded = [f" {unicodedata.normalize('NFC', text)} " for text in texts]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, padded), np.int64, len(padded))
        )
        raw = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        codes = np.where(
            raw < _NORMALISED_CODE_POINTS, self._table.take(raw, mode="clip"), raw
        )
        codes, offsets = _drop_masked(codes == _INVISIBLE, codes, offsets)
        self._substitute(codes)
        is_extra_space = np.append(
            False, (codes[1:] == _SPACE) & (codes[:-1] == _SPACE)
        )[: len(codes)]
        is_extra_space[offsets[:-1]] = False
        codes, offsets = _drop_masked(is_extra_space, codes, offsets)
        return codes.tobytes().decode("utf-32-le"), offsets

    def each(self, texts: Sequence[str]) -> list[str]:
        """Return one normalised string per input text."""
        joined, offsets = self.apply(texts)
        return [joined[start:end] for start, end in pairwise(offsets.tolist())]

    def _substitute(self, codes: np.ndarray) -> None:
        positions = np.flatnonzero((codes > _SPACE) & (codes < len(self._letters)))
        runs = run_offsets(positions - np.arange(len(positions)))
        after_letter = np.repeat(
            codes[positions[runs[:-1]] - 1] != _SPACE, np.diff(runs)
        )
        before_letter = np.repeat(
            codes[positions[runs[1:] - 1] + 1] != _SPACE, np.diff(runs)
        )
        is_digit = (codes[positions] >= ord("0")) & (codes[positions] <= ord("9"))
        # A leading "@" or "!" is much more likely to be a mention or punctuation than leetspeak.
        is_prefix = ~after_letter & np.isin(codes[positions], [ord("@"), ord("!")])
        is_letter = np.where(
            is_digit, after_letter | before_letter, before_letter & ~is_prefix
        )
        fallback = np.where(is_digit, codes[positions], _SPACE)
        codes[positions] = np.where(
            is_letter, self._letters[codes[positions]], fallback
        )


def _normalise_char(character: str, homoglyph_map: dict[str, str]) -> int:
    category = unicodedata.category(character)
    if category == "Cf" or "̀" <= character <= "ͯ":
        return _INVISIBLE
    nfkc_form = unicodedata.normalize("NFKC", character)
    if len(nfkc_form) == 1:
        character = nfkc_form
        category = unicodedata.category(nfkc_form)
    if category[0] not in "LMN" and character not in LEET_SUBSTITUTIONS:
        return _SPACE
    lower = character.lower()[0]
    return ord(homoglyph_map.get(character) or homoglyph_map.get(lower, lower))


def _drop_masked(
    mask: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return codes[~mask], offsets - np.searchsorted(np.flatnonzero(mask), offsets)


class TermMatcher:
    """Matches terms and exception phrases as whole normalised words using a single automaton.

    A trailing ``*`` is a wildcard that makes the last word of the phrase match as a prefix.
    """

    _EXCEPTION = -1

    def __init__(
        self, folding: TextNormaliser, terms: Sequence[str], exceptions: Sequence[str]
    ):
        self._folding = folding
        self._automaton = ahocorasick.Automaton()
        term_ids = [*range(len(terms)), *[self._EXCEPTION] * len(exceptions)]
        phrases = [*terms, *exceptions]
        for term_id, phrase, normalised in zip(
            term_ids, phrases, folding.each(phrases)
        ):
            pattern = normalised.rstrip() if phrase.endswith("*") else normalised
            if pattern.strip():
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def match(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text and term indices of matches outside exceptions, and each text's word count."""
        normalised, offsets = self._folding.apply(texts)
        n_words = [
            normalised.count(" ", start, end) - 1
            for start, end in pairwise(offsets.tolist())
        ]
        matches = self._automaton.iter(normalised) if len(self._automaton) else ()
        match_rows = np.array(
            [(end, *payload) for end, payload in matches], np.int64
        ).reshape(-1, 3)
        ends, term_ids, lengths = match_rows.T
        starts = ends - lengths

        # Matches are sorted by end offset, so a suffix minimum of starts detects enclosing exceptions.
        is_exception = term_ids == self._EXCEPTION
        min_starts = np.minimum.accumulate(
            np.append(starts[is_exception], len(normalised))[::-1]
        )[::-1]
        is_valid = min_starts[np.searchsorted(ends[is_exception], ends)] > starts
        text_ids = np.searchsorted(offsets, ends[is_valid], side="right") - 1
        return text_ids, term_ids[is_valid], np.array(n_words, np.int64)
