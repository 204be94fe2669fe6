"""Test that the quality rules match a reference implementation and run entirely in Spark SQL."""

import random
from collections import Counter, defaultdict

from gaugelake.llm.quality import QualityThresholds, apply_quality_rules
from gaugelake.llm.tables import read_documents
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
    words_in,
)
from tests.query_plans import physical_plan

COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept clean_text"
).split()


def reference_text_metrics(text):
    words = words_in(text)
    lines = [line for line in text.split("\n") if words_in(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def reference_quality_verdicts(docs, thresholds=QualityThresholds()):
    rows = [(row.doc_id, row.text or "", row.source) for row in docs.collect()]
    docs_by_host = defaultdict(set)
    docs_by_host_line = defaultdict(set)
    for doc_id, text, host in rows:
        for line in filter(None, map(words_in, text.lower().split("\n"))):
            docs_by_host[host].add((doc_id, text))
            docs_by_host_line[host, tuple(line)].add((doc_id, text))

    expected = Counter()
    for doc_id, text, host in rows:
        max_docs = max(
            thresholds.max_line_documents,
            thresholds.max_line_percent * len(docs_by_host[host]) / 100,
        )
        lines = text.split("\n")
        doc_counts = [
            len(docs_by_host_line[host, tuple(words_in(line.lower()))])
            for line in lines
        ]
        clean_text = "\n".join(
            line for line, count in zip(lines, doc_counts) if count <= max_docs
        )
        num_words, *_, num_repeated = metrics = reference_text_metrics(text)
        num_remaining = len(words_in(clean_text))
        base_failed = num_words < 20 or 100 * num_repeated > 30 * num_words
        depleted = num_remaining < num_words and (
            num_remaining < 20
            or 100 * num_remaining < thresholds.min_percent_left * num_words
        )
        expected[
            (
                doc_id,
                *metrics,
                base_failed,
                not base_failed and not depleted,
                clean_text,
            )
        ] += 1
    return expected


def test_sample_documents_match_reference(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    assert collect_row_counts(
        apply_quality_rules(docs), *COLUMNS
    ) == reference_quality_verdicts(docs)


def test_edge_cases_and_overlapping_repeats_match_reference(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=count)) for count in range(120)
    ]
    docs = make_documents_df(
        spark, make_edge_case_rows() + list(enumerate(repetitive_texts, 200))
    )
    result_df = apply_quality_rules(with_conflicting_columns(docs))
    assert collect_row_counts(result_df, *COLUMNS) == reference_quality_verdicts(docs)


def test_boilerplate_lines_are_removed_per_host(spark):
    rng = random.Random(0)
    footer = "Accept all cookies to go on reading this page"
    bodies = [generate_text(rng, 30) for _ in range(8)]
    rows = [(index, f"{bodies[index]}\n{footer}", "en", "a") for index in range(3)]
    rows += [(3, f" {footer.upper()}\r\n{generate_text(rng, 15)}", "en", "a")]
    rows += [(4, f"{bodies[4]}\n{footer}", "en", "b")] * 5
    result_df = apply_quality_rules(make_documents_df(spark, rows + rows[:1] * 4))
    assert collect_row_counts(
        result_df, "doc_id", "n_removed_lines", "base_failed", "kept"
    ) == Counter(
        [
            (0, 1, False, True),
            (1, 1, False, True),
            (2, 1, False, True),
            (3, 1, False, False),
        ]
        + [(4, 0, False, True)] * 5
        + [(0, 1, False, True)] * 4
    )


def test_line_frequency_threshold_scales_with_host_size(spark):
    rows = [
        (index, "shared" if index < 10 else f"own {index}", "en", "a")
        for index in range(100)
    ]
    docs = make_documents_df(spark, rows)
    depleted_counts = [
        apply_quality_rules(docs, QualityThresholds(max_line_percent=percent))
        .where("depleted")
        .count()
        for percent in (9, 10)
    ]
    assert depleted_counts == [10, 0]


def test_line_in_many_distinct_texts_is_removed_regardless_of_host_size(spark):
    texts = [f"page {index}\nfooter" for index in range(101)]
    texts += [f"post {index % 100}\nsignature" for index in range(110)]
    texts += ["one text copied"] * 110
    texts += [f"own {index}" for index in range(12_000)]
    rows = [(index, text, "en", "a") for index, text in enumerate(texts)]
    docs = make_documents_df(spark, [*rows, (-1, "signature\nfooter", "en", "b")])
    changed_df = apply_quality_rules(docs).where("n_removed_lines > 0")
    assert collect_row_counts(
        changed_df, "doc_id", "clean_text", "depleted"
    ) == Counter((index, f"page {index}", True) for index in range(101))


def test_physical_plan_has_no_python_udfs(spark, sample_dir):
    plan = physical_plan(apply_quality_rules(read_documents(spark, sample_dir)))
    assert "Python" not in plan and "Arrow" not in plan
