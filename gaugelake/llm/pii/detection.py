"""PII detection and redaction over DataFrames, without a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.batches import batch_udf_column, text_column, with_fields
from gaugelake.llm.common.words import as_list
from gaugelake.llm.pii.patterns import KINDS, Span, is_valid, find_pattern_spans
from gaugelake.llm.pii.tagger import ShapeTagger

_SPANS = "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def find_personal_data(docs: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Add the PII ``spans`` of each full text, sorted by kind in ``KINDS`` order and then by start.

    Includes all valid regex matches, flagged ``by_pattern``, and any valid tagger spans that they
    do not fully cover. Spans may overlap. A null or empty text has none. An existing ``spans``
    column is replaced, duplicate rows are preserved, and empty input returns no rows.
    """

    def detect(texts: pa.Array) -> list[pa.Array]:
        rows: list[list[tuple]] = [[]] * len(texts)
        for index, (matched, tagged) in _detect_spans(texts, tagger).items():
            spans = [(*span, True) for span in matched] + [
                (*span, False) for span in tagged
            ]
            rows[index] = sorted(
                spans, key=lambda span: (KINDS.index(span[0]), span[1:])
            )
        return [pa.array(rows, pa.list_(_SPAN))]

    return with_fields(docs, batch_udf_column(text_column(), detect, _SPANS))


def redact_personal_data(docs: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Texts without spans, including
    nulls, and all other columns are unchanged.
    """

    def redact(texts: pa.Array) -> list[pa.Array]:
        rows: list[str | None] = [None] * len(texts)
        for index, (matched, tagged) in _detect_spans(texts, tagger).items():
            rows[index] = _redact_spans(texts[index].as_py(), matched + tagged)
        return [pa.array(rows, pa.string())]

    redacted = batch_udf_column(text_column(), redact, "text string")["text"]
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def _detect_spans(
    texts: pa.Array, tagger: ShapeTagger
) -> dict[int, tuple[list[Span], list[Span]]]:
    """Map the index of each text containing PII to its regex spans and additional tagger spans."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@]"))
    candidates = as_list(texts.take(indices))
    spans_by_index = {}
    for index, text, tagged in zip(
        as_list(indices), candidates, tagger.find(candidates)
    ):
        matched = find_pattern_spans(text)
        is_covered = np.zeros(len(text), bool)
        for span in matched:
            is_covered[span.start : span.end] = True
        extra_spans = [
            Span(kind, start, end)
            for kind, start, end in tagged
            if not is_covered[start:end].all() and is_valid(kind, text[start:end])
        ]
        if matched or extra_spans:
            spans_by_index[index] = matched, extra_spans
    return spans_by_index


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
