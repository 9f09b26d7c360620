"""Personal data in text, with built-in functions only and no shuffle.

A regular expression proposes spans of each kind, a validator such as the Luhn or mod-97 checksum
confirms them, and words nearby raise or lower their score.

The patterns are possessive and never restart inside a run that has already failed. So they take
linear time and no stack, even on a million digits in a row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import select_texts
from skyledger.llm.spans import merge_spans, evaluate_once, replace_spans

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3

_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, score: double>>"
_CUMSUM_CHUNK_SIZE = 512


def passes_luhn(digits: Column) -> Column:
    """The check of payment cards, which doubles every second digit from the right."""
    doubled = F.translate(digits, "0123456789", "0246813579")
    places = F.sequence(F.lit(1), F.length(digits))
    values = F.transform(
        places,
        lambda i: F.substr(F.when(i % 2 == 0, doubled).otherwise(digits), -i, F.lit(1)),
    )
    return _array_sum(values.cast("array<int>")) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """The check of account numbers: the first four characters go last, and A counts as 10."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda symbol: F.conv(symbol, 36, 10).cast("int")
    )
    shifted_in = F.aggregate(
        values,
        F.lit(0),
        lambda rest, n: (rest * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return shifted_in == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(least, most)


def _is_card(least: int, most: int) -> Callable[[Column], Column]:
    return lambda match: F.when(
        _has_digits(least, most)(match),
        evaluate_once(_extract_digits(match), passes_luhn),
    )


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.try_cast("int") <= 255)


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data.

    A confirmed match has ``score``, plus ``CONTEXT_WEIGHT`` if one of ``supporting`` is near and
    minus that if one of ``opposing`` is. A text that lacks ``needs`` is not searched at all.
    """

    kind: str
    pattern: str
    score: float
    confirms: Callable[[Column], Column] | None = None
    supporting: Sequence[str] = ()
    opposing: Sequence[str] = ()
    needs: str = ""


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "cvv",
    "expires",
)
_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "call", "fax")
_COMMERCE_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")

# The first four score high enough that no context takes them below the default limit of 0.5.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting=("email", "e-mail", "mail", "contact"),
        opposing=("ssh", "git"),
        needs="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        0.8,
        _is_ip,
        ("ip", "address", "host", "client", "login"),
        ("version", "release", "section"),
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        0.85,
        _is_card(16, 19),
        _CARD_WORDS,
        _COMMERCE_WORDS,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.8,
        _has_digits(8, 15),
        _PHONE_WORDS,
        needs="+",
    ),
    Recogniser(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.8,
        lambda match: passes_mod_97(F.replace(match, F.lit(" "))),
        ("iban", "bank", "account", "transfer"),
    ),
    Recogniser(
        "short_card",
        r"[3-6](?<![\w+].|[0-9][ -].)(?:[ -]?[0-9]){12,}+",
        0.55,
        _is_card(13, 15),
        _CARD_WORDS,
        _COMMERCE_WORDS,
    ),
    Recogniser(
        "ssn",
        r"[0-8](?<![\w-].)[0-9]{2}(?<!000|666)-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        0.4,
        supporting=("ssn", "social security", "taxpayer"),
        needs="-",
    ),
    Recogniser(
        "local_phone",
        r"[(0-9](?<![\w+(].|[0-9)][ .-].)[ ().0-9-]{5,18}[0-9](?![ .-]?[0-9])",
        0.3,
        _has_digits(7, 12),
        _PHONE_WORDS,
        _COMMERCE_WORDS,
    ),
)


def find_pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> Column:
    """The ``start``, ``end``, ``kind`` and ``score`` of each finding, by recogniser and then start.

    Within a kind, matches are leftmost and do not overlap, and one that fails its validator is
    not tried in a shorter form. Spans of different kinds may overlap. A null text has none.
    """
    found = F.concat(*(_recognise(text, recogniser) for recogniser in recognisers))
    return F.filter(found, lambda span: span["score"] >= min_score)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """One row per input row: ``doc_id`` and the ``personal_spans`` of its whole text, as ``spans``.

    Ids may be null or repeated. Other columns are ignored.
    """
    spans = find_pii_spans(F.col("text"), recognisers, min_score)
    return select_texts(docs).select("doc_id", spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """The documents with a marker such as ``<EMAIL>`` for each finding; only ``text`` changes.

    Findings that overlap or touch get one marker, that of the first. A null text stays null.
    """

    def marker(span: Column) -> Column:
        return F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))

    spans = merge_spans(find_pii_spans(docs["text"], recognisers, min_score))
    return docs.withColumn(
        "text", evaluate_once(spans, lambda s: replace_spans(docs["text"], s, marker))
    )


def _recognise(text: Column, recogniser: Recogniser) -> Column:
    """One kind's confirmed spans. The matches and the gaps between them give the positions."""

    def describe(matches: Column, gaps: Column, ends: Column) -> Column:
        def span(match: Column, i: Column) -> Column:
            reach = F.lit(CONTEXT_CHARACTERS)
            context = F.concat_ws(
                " ", F.right(gaps[i], reach), F.left(gaps[i + 1], reach)
            )
            described = F.struct(
                ends[i] - F.length(match),
                ends[i],
                F.lit(recogniser.kind),
                _score(context, recogniser),
            )
            confirms = recogniser.confirms
            return F.when(confirms(match), described) if confirms else described

        return F.array_compact(F.transform(matches, span)).cast(_SPANS_TYPE)

    def locate(matches: Column, gaps: Column) -> Column:
        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return evaluate_once(
            evaluate_once(strides, _array_cumsum),
            lambda ends: describe(matches, gaps, ends),
        )

    def if_any(matches: Column) -> Column:
        gaps = F.split(text, recogniser.pattern)
        return F.when(
            F.size(matches) > 0, evaluate_once(gaps, lambda gaps: locate(matches, gaps))
        )

    matches = F.regexp_extract_all(text, F.lit(recogniser.pattern), 0)
    searched = F.when(text.contains(recogniser.needs), evaluate_once(matches, if_any))
    return F.coalesce(searched, F.array().cast(_SPANS_TYPE))


def _score(context: Column, recogniser: Recogniser) -> Column:
    def mentions(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else F.lit(0)
        )

    balance = mentions(recogniser.supporting) - mentions(recogniser.opposing)
    score = F.round(recogniser.score + CONTEXT_WEIGHT * balance, 6)
    return F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def _array_cumsum(values: Column) -> Column:
    """Appending copies an array, so the totals are built in short stretches and then joined."""

    def extend(totals: Column, first: Column) -> Column:
        stretch = F.aggregate(
            F.slice(values, first, _CUMSUM_CHUNK_SIZE),
            F.slice(totals, -1, 1),
            lambda so_far, value: F.concat(
                so_far, F.array(F.element_at(so_far, -1) + value)
            ),
        )
        return F.concat(totals, F.slice(stretch, 2, _CUMSUM_CHUNK_SIZE))

    firsts = F.sequence(F.lit(1), F.size(values), F.lit(_CUMSUM_CHUNK_SIZE))
    from_zero = F.aggregate(firsts, F.array(F.lit(0)).cast("array<int>"), extend)
    return F.slice(from_zero, 2, F.size(values))
