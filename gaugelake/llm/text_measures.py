"""Text metrics as Spark SQL expressions. Words are delimited by ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.functions.evaluation import let

# Characters that are rare in prose and common in markup and junk.
SYMBOLS = "#*$%&|<>"
# The n-gram size for repetition detection. Must be a power of two.
REPEAT_WINDOW_WORDS = 8

_OTHER_SPACES = "\t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """Split text into words. Literal replacements are several times faster than a regex."""
    for space in _OTHER_SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def lines_of(text: Column) -> Column:
    """Split text on line feeds."""
    return F.split(text, "\n")


def has_word(line: Column) -> Column:
    """Return whether a line contains a non-whitespace character."""
    return F.btrim(line, F.lit(f" {_OTHER_SPACES}")) != ""


def measure_text(text: Column) -> Column:
    """Return a struct of counts for non-null text.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` the ``SYMBOLS``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by repeated n-grams, including the first occurrence.
    """

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - _count_characters(text, f" {_OTHER_SPACES}"),
            "n_symbols": _count_characters(text, SYMBOLS),
            "n_dup_lines": let(F.filter(lines_of(text), has_word), _count_repeats),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(words_of(text), compute_metrics)


def _count_characters(text: Column, ascii_characters: str) -> Column:
    remaining = text
    for character in ascii_characters:
        remaining = F.replace(remaining, F.lit(character))
    return F.octet_length(text) - F.octet_length(remaining)


def _count_repeats(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, finding candidates by hash and verifying them by text."""

    def build_ngram(start: Column) -> Column:
        text = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW_WORDS), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    def count_from_hashes(hashes: Column) -> Column:
        candidates = F.transform(_repeated_hash_positions(hashes), build_ngram)
        starts = _keep_duplicates(candidates, lambda ngram: ngram["text"])["start"]
        covered_count = let(F.sort_array(starts), _count_covered_words)
        return F.when(_count_repeats(hashes) > 0, covered_count).otherwise(0)

    is_long_enough = F.size(words) > REPEAT_WINDOW_WORDS
    return F.when(
        is_long_enough, let(_window_hashes(words), count_from_hashes)
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash each n-gram by combining word hashes pairwise, doubling the width at each step."""

    def combine_hashes(hashes: Column, width: int) -> Column:
        count = F.size(hashes) - width
        halves = F.slice(hashes, 1, count), F.slice(hashes, 1 + width, count)
        return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while width < REPEAT_WINDOW_WORDS:
        hashes = let(hashes, lambda prev_hashes: combine_hashes(prev_hashes, width))
        width *= 2
    return hashes


def _repeated_hash_positions(hashes: Column) -> Column:
    """Return the positions of hashes whose low 32 bits occur more than once.

    Those bits and the position are packed into one long, because primitives sort fastest.
    """
    packed = F.transform(
        hashes, lambda hash_value, start: F.shiftleft(hash_value, 32) + start
    )
    duplicates = _keep_duplicates(packed, lambda value: F.shiftright(value, 32))
    return F.transform(
        duplicates, lambda value: value.bitwiseAND(2**32 - 1).cast("int")
    )


def _keep_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Sort ``values`` and keep those with the same ``key`` as an adjacent element."""

    def filter_sorted(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return key(value).isin(
                *(key(F.get(sorted_values, index + step)) for step in (-1, 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_sorted)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at sorted ``starts``, counting overlaps once."""

    def count_until_next(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_until_next), F.lit(0), lambda acc, x: acc + x
    )
