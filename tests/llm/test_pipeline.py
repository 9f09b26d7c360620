"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from skyledger.llm.mixing import schedule_mix, compute_tempered_targets
from skyledger.llm.token_files import read_tokens
from skyledger.operators.frames import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, generate_words
from tests.llm.test_token_files import ids_of

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, output_dir, docs=(), labels=(), items=()):
    tables = {
        "documents": with_conflicting_columns(
            create_literal_df(spark, docs, DOCUMENT_SCHEMA)
        ),
        "labels": create_literal_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_literal_df(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = [" ".join(generate_words(n, 600, n_distinct=3000)) for n in range(300)]
    toxic_ids = set(range(0, 300, 10))
    benchmark_text = " ".join(generate_words(1000, 15))
    for i in toxic_ids:
        texts[i] += " zorg blat" * 5
    texts[201], texts[202], texts[203] = (
        texts[1],
        texts[1] + " more",
        f"{texts[203]} {benchmark_text}",
    )
    docs = [(i, text, "web" if i % 4 else "books") for i, text in enumerate(texts)]
    docs += [(400 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [(None, "no id", "books"), (500, "twice", "books"), (500, "twice", "books")]
    labels = [(i, int(i in toxic_ids)) for i in range(150)]
    write_tables(spark, tmp_path, docs, labels, [(1, benchmark_text)])

    result = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()

    clean_docs = [doc for doc in docs if doc[0] not in {*toxic_ids, 201, 202, 203}]
    clean_df = create_literal_df(spark, clean_docs, DOCUMENT_SCHEMA)
    selected_df = schedule_mix(clean_df, compute_tempered_targets(clean_df)).filter(
        "selected"
    )
    id_counts = Counter(doc[0] for doc in clean_docs)
    ordered_ids = [
        row.doc_id for row in selected_df.orderBy("slot", "offset").collect()
    ]
    assert [row.doc_id for row in result] == [
        doc_id for doc_id in ordered_ids for _ in range(id_counts[doc_id])
    ]
    assert 150 < len(result) < len(clean_docs)
    text_by_id = {doc_id: text for doc_id, text, _ in docs}
    for row in read_tokens(spark, result[0].token_folder).collect():
        assert row.ids == [*ids_of(text_by_id[row.doc_id]), 0]


def test_stages_handle_empty_input_and_filters_preserve_schema(spark, tmp_path):
    write_tables(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, apply_stage in filter_stages:
        result_df = apply_stage(spark, docs, str(tmp_path))
        assert (result_df.dtypes, result_df.count()) == (docs.dtypes, 0)
    assert encode(spark, docs, str(tmp_path)).count() == 0
