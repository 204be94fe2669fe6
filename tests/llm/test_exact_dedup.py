"""Tests that sort-based exact deduplication matches a dict-based reference implementation."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gaugelake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from gaugelake.llm.tables import read_documents
from tests.llm.corpora import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)
from tests.query_plans import physical_plan, settings

SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


def reference_dedup(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lower_ascii(text)].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).digest()
        for index, doc_id in enumerate(ids):
            expected[
                doc_id, keep_id, len(ids), index == ids.index(keep_id), digest
            ] += 1
    return expected


def make_skewed_rows():
    """Return rows with a common 100-byte prefix (ignoring case), a third with the same text."""
    rng = random.Random(0)
    texts = ["same " * 20 + generate_text(rng, 2) for _ in range(90)]
    return [(n, rng.choice(texts) if n % 3 else texts[0].upper()) for n in range(600)]


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_handles_edge_cases_and_groups_spanning_partitions_and_batches(
    spark, keep, choose
):
    rows = (
        make_edge_case_rows()
        + make_skewed_rows()
        + [(-(2**63), "one")]
        + [(700, "again")] * 40
    )
    with settings(spark, SMALL_PARTITIONS_CONF):
        result_df = find_exact_duplicates(
            with_conflicting_columns(make_documents_df(spark, rows)), keep
        )
        assert collect_row_counts(result_df) == reference_dedup(rows, choose)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.pmod(F.hash(*columns), F.lit(2))
    )
    rows = make_skewed_rows()
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert collect_row_counts(
            find_exact_duplicates(make_documents_df(spark, rows))
        ) == reference_dedup(rows, min)


def test_retained_rows_are_unchanged(spark):
    rows = [(2, "Aé"), (2, "Aé"), (5, "aé"), (6, "aÉ"), (6, "b"), (8, None), (9, "")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [(2, "Aé"), (6, "aÉ"), (6, "b"), (8, None)]
    )


def test_drop_duplicates_shuffles_text_column_once(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(drop_exact_duplicates(read_documents(spark, sample_dir)))
    assert len(re.findall(r"Exchange\nInput .*\btext#", plan)) == 1, plan


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError):
        find_exact_duplicates(make_documents_df(spark, []), keep="newest")
