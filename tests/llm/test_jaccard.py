"""Test that the similarity join finds the same pairs as a brute-force comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from gaugelake.llm.jaccard.candidates import candidate_block_pairs
from gaugelake.llm.jaccard.join import drop_near_duplicates, find_near_duplicates
from gaugelake.llm.jaccard.screen import prefilter_texts
from gaugelake.llm.jaccard.shingles import Similarity
from gaugelake.llm.jaccard.variants import assign_variant_keys, deduplicate_variants
from gaugelake.sinks.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    mutate_text,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
    words_in,
)


def reference_similar_pairs(rows, similarity=Similarity()):
    def build_shingles(text):
        words = words_in(lower_ascii(text))
        width = similarity.words
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    def are_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        )

    shingle_sets = [build_shingles(row[1]) for row in rows]
    neighbors = [
        {j for j, b in enumerate(shingle_sets) if i != j and are_similar(a, b)}
        for i, a in enumerate(shingle_sets)
    ]
    expected = Counter()
    for index, row in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        expected[
            row[0],
            len(shingle_sets[index]),
            min(ids, default=None),
            len(neighbors[index]),
        ] += 1
    return expected


def make_near_duplicate_rows(seed):
    """Build rows with a large cluster, a chain of edits, duplicates and boilerplate-heavy texts."""
    rng = random.Random(seed)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 1))
    texts = [mutate_text(rng, base_text, rng.randrange(5)) for _ in range(150)] + chain
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(1, 30))}" for _ in range(80)
    ]
    for _ in range(40):
        text = generate_text(rng, rng.randrange(6, 80))
        texts += [text, text.upper(), mutate_text(rng, text, 1)][: rng.randint(1, 3)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 60))) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("similarity", "block_weight"), [(Similarity(), 3_000), (Similarity(3, 55), 20_000)]
)
def test_finds_clusters_spanning_many_blocks(spark, similarity, block_weight):
    rows = make_near_duplicate_rows(similarity.percent)
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), similarity, block_weight
    )
    assert collect_row_counts(result_df) == reference_similar_pairs(rows, similarity)


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(3, 90)])
def test_deduplication_preserves_connectivity_of_dense_clusters(spark, similarity):
    rows = make_near_duplicate_rows(similarity.percent)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows), similarity, block_weight=3_000
    )
    component_ids = {
        (min_id,) for _, _, min_id, _ in reference_similar_pairs(rows, similarity)
    }
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(component_ids)


def test_candidate_pairs_exclude_blocks_in_same_cluster(spark):
    cluster_ids = [7, 7, 7, 8, 8, None, None]
    rows = [(block, block, cluster_id) for block, cluster_id in enumerate(cluster_ids)]
    blocks_df = spark.createDataFrame(rows, "set_id long, block long, clan long")
    set_columns = {
        "size": F.lit(1),
        "ordered": F.array(F.lit(5)),
        "prefix_length": F.lit(1),
    }
    result_df = candidate_block_pairs(
        blocks_df.select("set_id").withColumns(set_columns), blocks_df, Similarity()
    )
    pairs = combinations(range(len(cluster_ids)), 2)
    assert collect_row_counts(result_df) == Counter(
        (a, b)
        for a, b in pairs
        if cluster_ids[a] != cluster_ids[b] or not cluster_ids[a]
    )


def test_template_variants_are_deduplicated_only_if_threshold_is_met(spark):
    rng = random.Random(0)
    # Pages with 8 shared shingles and 1 unique shingle are exactly 80% similar; 7 shared is too few.
    at_threshold = generate_text(rng, 12)
    below_threshold = generate_text(rng, 11)
    texts = [
        f"{template} no{number}"
        for template in (at_threshold, below_threshold)
        for number in range(20)
    ]
    rows = list(enumerate([*texts, texts[0], at_threshold]))
    docs = make_documents_df(spark, rows)
    candidates_df = materialize(prefilter_texts(docs, Similarity()))
    sets_df = deduplicate_variants(assign_variant_keys(candidates_df, Similarity()))
    assert collect_row_counts(sets_df, "size", "copies") == {(9, 21): 1, (8, 1): 21}
    assert collect_row_counts(find_near_duplicates(docs)) == reference_similar_pairs(
        rows
    )


def test_handles_edge_cases_and_threshold_boundary(spark):
    words = generate_text(random.Random(0), 104).split()
    # 100, 80 and 63 shingles: 80/100 is exactly at the 80% threshold and 63/80 is just below it.
    rows = make_edge_case_rows() + [
        (200 + count, " ".join(words[:count])) for count in (104, 84, 67)
    ]
    actual = collect_row_counts(
        find_near_duplicates(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    assert actual == reference_similar_pairs(rows)
    assert {(304, 100, 284, 1), (267, 63, 267, 0)} <= actual.keys()


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(random.Random(0), 100)
    other_text = generate_text(random.Random(1), 100)
    rows = [
        (7, f"{text} more"),
        (3, text),
        (3, text),
        (None, text),
        (3, other_text),
        (8, ""),
        (9, None),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [(3, text), (3, other_text), (8, ""), (9, None)]
    )


def test_prefilter_excludes_exact_duplicates_and_boilerplate_only_overlap(spark):
    rng = random.Random(0)
    footer = generate_text(rng, 50)
    rows = [(index, f"{generate_text(rng, 500)} {footer}") for index in range(200)]
    rows += [(200, mutate_text(rng, rows[0][1], 1)), (201, rows[1][1])]
    candidates_df = prefilter_texts(make_documents_df(spark, rows), Similarity()).where(
        "size(shingles) > 0"
    )
    assert collect_row_counts(candidates_df, "first.row_key.doc_id") == Counter(
        [(0,), (200,)]
    )


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError):
        Similarity(percent=0)
