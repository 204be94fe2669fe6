"""End-to-end tests for the corpus pipeline. The email address is synthetic test data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

import corpus_pipeline
from gaugelake.sinks.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_pipeline_drops_or_redacts_dirty_documents_and_preserves_clean_ones(
    spark, tmp_path, byte_tokenizer
):
    rng = random.Random(0)
    clean_texts = {doc_id: generate_text(rng, 150) for doc_id in range(20)}
    dirty_texts = {
        20: "?! 42",
        21: "漢字 かな",
        -1: clean_texts[0].upper(),
        22: mutate_text(rng, clean_texts[1], 1),
        23: f"{generate_text(rng, 30)} jo@example.com",
    }
    rows = [(doc_id, text, "en") for doc_id, text in clean_texts.items()] + list(
        dirty_texts.items()
    )
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    chunks = corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    ids = pa.array([np.frombuffer(row.ids, "<u4")[:-1].tolist() for row in chunks])
    decoded_rows = zip(
        [row.doc_id for row in chunks], byte_tokenizer.decode(ids).to_pylist()
    )
    redacted_text = dirty_texts[23].replace("jo@example.com", "[EMAIL]")
    assert Counter(decoded_rows) == Counter([*clean_texts.items(), (23, redacted_text)])


def test_stages_handle_edge_case_rows_and_modify_only_pii(spark):
    rows = [(*row, "en") for row in make_edge_case_rows()] + [
        (300, "mail jo@example.com")
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        result_df = materialize(stage(spark, docs, ""))
        assert result_df.dtypes == docs.dtypes
        changed = [
            (row.text, row.n_chars)
            for row in set(result_df.collect()) - set(docs.collect())
        ]
        assert changed == ([("mail [EMAIL]", 12)] if name == "pii" else [])
    assert pack_stage(spark, docs, "").where("piece = 0").count() == len(rows)


def test_empty_table_produces_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
