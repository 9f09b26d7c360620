"""Column expressions for spans: ``start`` and exclusive ``end`` structs, in 0-based code points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sql_text import quoted
from skyledger.llm.frames import document_join_condition, split_by_findings
from skyledger.operators.staging import stage


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def merge_spans(spans: Column) -> Column:
    """Sort and merge overlapping or adjacent spans, keeping the first span's other fields."""

    # With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    def merge(sorted_spans: Column, ends: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, index)["start"] > F.get(ends, index - 1),
                F.lit(True),
            )

        first_spans = F.filter(sorted_spans, lambda _, index: has_gap_before(index))
        merged_ends = F.filter(ends, lambda _, index: has_gap_before(index + 1))
        return F.zip_with(
            first_spans, merged_ends, lambda span, end: span.withField("end", end)
        )

    def sort_ends_and_merge(sorted_spans: Column) -> Column:
        return evaluate_once(
            F.sort_array(sorted_spans["end"]), lambda ends: merge(sorted_spans, ends)
        )

    return evaluate_once(F.sort_array(spans), sort_ends_and_merge)


def total_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span)``. Requires sorted, disjoint spans."""

    def get_previous_end(index: Column) -> Column:
        return F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))

    def build_segment(span: Column, index: Column) -> Column:
        prefix = F.substr(
            text, get_previous_end(index) + 1, span["start"] - get_previous_end(index)
        )
        return F.concat(prefix, replacement(span))

    suffix = F.substr(text, get_previous_end(F.size(spans)) + 1)
    return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)


def remove_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove the ``spans`` listed in an operator's ``findings`` from each document's text.

    All rows and columns are preserved. Only ``text`` changes, and null text remains null.
    """
    staged_findings = stage(
        findings.filter("size(spans) > 0").select("doc_id", "text_hash", "spans")
    )
    (candidate_docs, unmatched_docs), spans_df = (
        split_by_findings(docs, staged_findings),
        staged_findings.hinted,
    )
    cleaned_text = replace_spans(docs["text"], spans_df["spans"], lambda _: F.lit(""))
    text = (
        F.when(spans_df["spans"].isNull(), docs["text"])
        .otherwise(cleaned_text)
        .alias("text")
    )
    columns = [text if name == "text" else docs[quoted(name)] for name in docs.columns]
    return (
        candidate_docs.join(spans_df, document_join_condition(docs, spans_df), "left")
        .select(*columns)
        .union(unmatched_docs)
    )
