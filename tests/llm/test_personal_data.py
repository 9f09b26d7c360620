"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from skyledger.llm import queries
from skyledger.llm.personal_data import find_personal_data, redact_personal_data
from skyledger.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    make_documents,
    make_documents_with_ids,
)

CARD_NUMBER = "4111 1111-1111 1111"
FRAGMENTS = (
    *"@..-+ ()_1905a😀\n",
    *(
        "a@b.c",
        "10.0.0.1",
        "0255.",
        "256",
        CARD_NUMBER,
        "+1 (555) 010-",
        "order ",
        "version ",
    ),
)


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts):
    findings_by_id = index_by_key(find_personal_data(make_documents(spark, texts)))
    return [findings_by_id[i].spans for i in range(len(texts))]


def test_random_fragments_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "000000000000001.2.3.4",
        "1.2.3.99999999999",
    ]
    for text, spans in zip(texts, collect_spans(spark, texts)):
        actual = [
            f"{s.kind}:{s.start}:{s.end}"
            for s in spans
            if s.kind in REFERENCE_DETECTORS
        ]
        assert actual == reference_spans(text), text


def test_extended_detectors_use_checksums_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE88370400440532013000": [],
        "amex 3782 822463 10005": [("short_card", 0.85)],
        "378282246310005": [("short_card", 0.55)],
        "378282246310006": [],
        "invoice 378282246310005": [],
        f"invoice {CARD_NUMBER}": [("card", 0.55)],
        "SSN: 123-45-6789": [("ssn", 0.7)],
        "ssn 666-45-6789": [],
        "part 123-45-6789": [],
        "(555) 010-9999 is my mobile": [("local_phone", 0.6)],
        "call +1 (555) 010-9999": [("phone", 1.0)],
        "call" + " far" * 20 + " 555 010 9999": [],
    }
    actual = [
        [(s.kind, s.score) for s in spans]
        for spans in collect_spans(spark, list(expected))
    ]
    assert dict(zip(expected, actual)) == expected


def test_long_inputs_avoid_stack_overflow_and_report_correct_offsets(spark):
    non_pii_texts = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "+1" + " " * 300_000,
        *EDGE_CASE_TEXTS,
    ]
    *non_pii_spans, long_email_spans, repeated_email_spans = collect_spans(
        spark, [*non_pii_texts, "a@" + "b." * 100_000, "é x@y.z " * 3000]
    )
    assert not any(non_pii_spans)
    assert [(s.start, s.end) for s in long_email_spans] == [(0, 200_001)]
    assert [(s.start, s.end) for s in repeated_email_spans] == [
        (8 * n + 2, 8 * n + 7) for n in range(3000)
    ]


def test_redaction_changes_only_text_column(spark):
    text = f"😀 1.2.3.4@b.org, {CARD_NUMBER}."
    docs = make_documents_with_ids(
        spark, [(None, text), (None, text), (1, None), (2, "plain")]
    )
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    texts = sorted((row.text for row in redacted_df.collect()), key=str)
    assert texts == [None, "plain", *["😀 <IP>, <CARD>."] * 2]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_sample_digests_match_reference_without_python_udfs_or_shuffle(spark, data_dir):
    result_df = queries.personal_data(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Exchange", result_df._jdf.queryExecution().toString()
    )
    findings_by_id = index_by_key(result_df)
    for doc in read_table(spark, data_dir, "documents").collect():
        spans, row = reference_spans(doc.text), findings_by_id[doc.doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            str(spans).count(kind) for kind in REFERENCE_DETECTORS
        ]
        assert row.spans.startswith(",".join(spans))
