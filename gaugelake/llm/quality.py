"""Quality rules: remove per-host boilerplate lines and flag documents with little other content.

Menus, banners and footers recur in many documents of one host. Lines are normalised and hashed,
and only the hashes are shuffled to count them. Everything runs in Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.evaluation import let
from gaugelake.llm.common.batches import temp_column_name, with_fields
from gaugelake.llm.common.rows import row_key
from gaugelake.llm.text_measures import lines_of, measure_text, words_of
from gaugelake.operators.skew import salted_join
from gaugelake.sinks.scratch import materialize


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document-level checks, boilerplate detection and remaining content.

    A line is removed if it occurs in more than ``max_line_documents`` documents of its host, and
    also in either more than ``max_line_percent`` of them or, regardless of host size, more than
    ``max_line_texts`` distinct texts. A document with removed lines is marked ``depleted`` if fewer
    than ``min_words``, or less than ``min_percent_left`` of its words, remain.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 3
    max_line_percent: float = 1.0
    min_percent_left: int = 25
    max_line_texts: int = 100


def apply_quality_rules(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Add quality metrics and flags to each row, plus its boilerplate-free text as ``clean_text``.

    Adds the counts from ``measure_text``, ``base_failed`` (too short or too repetitive),
    ``n_removed_lines``, ``n_words_left``, ``depleted`` and ``kept``, replacing any columns with
    those names. Texts are shuffled only if ``text`` or ``clean_text`` is used downstream.

    Line comparison ignores case and spacing. Null text is treated as empty, and rows with a null
    host are grouped as one host. Duplicate rows count as one document and get the same result.
    Empty input returns no rows.
    """
    text = F.coalesce("text", F.lit(""))
    key = row_key(F.col(host))
    keyed = docs.select(
        key.alias("row_key"), F.xxhash64(host).alias("host"), text.alias("text")
    )
    lines_by_doc = _find_boilerplate_lines(keyed, limits).groupBy("row_key")
    stats = F.struct(
        F.collect_list("number").alias("numbers"), F.sum("words").alias("words")
    )

    join_key = temp_column_name("row_key")
    stats_col = temp_column_name("loss")
    removals = lines_by_doc.agg(stats.alias(stats_col)).withColumnRenamed(
        "row_key", join_key
    )
    metrics = with_fields(docs.withColumn(join_key, key), measure_text(text))

    n_words = F.col("n_words")
    line_numbers = F.coalesce(F.col(stats_col)["numbers"], F.array())
    n_left = n_words - F.coalesce(F.col(stats_col)["words"], F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    is_below_min = (n_left < limits.min_words) | (
        100 * n_left < limits.min_percent_left * n_words
    )
    depleted = (n_left < n_words) & is_below_min
    columns = {
        "base_failed": base_failed,
        "n_removed_lines": F.size(line_numbers).cast("long"),
        "n_words_left": n_left,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
        "clean_text": _remove_lines(text, line_numbers),
    }
    return (
        metrics.join(removals, join_key, "left")
        .withColumns(columns)
        .drop(join_key, stats_col)
    )


def _find_boilerplate_lines(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the ``row_key``, line ``number`` and count of ``words`` for each boilerplate line."""
    features = F.inline(F.transform(lines_of(F.col("text")), _line_features))
    lines = materialize(docs.select("row_key", "host", features).where("words > 0"))
    n_documents = F.count_distinct("row_key")
    recurring = (
        lines.groupBy("host", "line")
        .agg(
            n_documents.alias("documents"),
            F.count_distinct("row_key.content").alias("texts"),
        )
        .where(F.col("documents") > limits.max_line_documents)
    )
    host_counts = lines.groupBy("host").agg(n_documents.alias("host_documents"))
    exceeds_percent = 100 * F.col("documents") > limits.max_line_percent * F.col(
        "host_documents"
    )
    boilerplate = salted_join(
        materialize(recurring), host_counts, ["host"], ["line"]
    ).where(exceeds_percent | (F.col("texts") > limits.max_line_texts))
    return salted_join(
        lines, boilerplate, ["host", "line"], ["row_key"], "left_semi"
    ).distinct()


def _line_features(line: Column, number: Column) -> Column:
    def build_features(words: Column) -> Column:
        line_hash = F.xxhash64(F.concat_ws(" ", words))
        return F.struct(
            number.alias("number"),
            line_hash.alias("line"),
            F.size(words).alias("words"),
        )

    return let(words_of(F.lower(line)), build_features)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda number: lines[number]), "\n")

    return F.when(
        F.size(line_numbers) > 0, let(lines_of(text), join_remaining)
    ).otherwise(text)
