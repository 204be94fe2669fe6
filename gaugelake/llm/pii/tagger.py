"""PII tagging based on the shapes of tokens and their neighbours.

Every PII kind contains a digit or an at sign, so only such tokens and their immediate neighbours
are span candidates. Each run of candidates forms one chain of the conditional random field (CRF).
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.batches import text_column
from gaugelake.llm.common.ragged import Ragged, mark_run_starts
from gaugelake.llm.pii.crf import Crf
from gaugelake.llm.pii.patterns import KINDS, Span
from gaugelake.llm.pii.shapes import Tokens, shape_features, tokenize

WINDOW = (-2, -1, 0, 1, 2)

# BIO encoding: label 0 is outside. Each kind has an odd begin label, followed by its inside label.
_LABELS = np.arange(2 * len(KINDS) + 1)
_IS_INSIDE_LABEL = (_LABELS > 0) & (_LABELS % 2 == 0)
_ALLOWED_TRANSITIONS = ~_IS_INSIDE_LABEL | ((_LABELS[:, None] + 1) // 2 == _LABELS // 2)


@dataclass(frozen=True)
class ShapeTagger:
    """A trained CRF and its mapping of feature names to ids. Unknown features map to id 0."""

    feature_numbers: dict[str, int]
    crf: Crf

    def find(self, texts: list[str]) -> list[list[Span]]:
        """Return the spans of each text, in order."""
        tokens = tokenize(texts)
        indices, chains = _build_feature_chains(
            tokens, lambda name: self.feature_numbers.get(name, 0)
        )
        known_features = np.where(
            chains.values < len(self.crf.weights), chains.values, 0
        )
        labels = self.crf.decode(chains.with_values(known_features))
        starts = np.flatnonzero(labels % 2)
        ends = np.flatnonzero((labels > 0) & ~np.roll(_IS_INSIDE_LABEL[labels], -1))

        spans_by_text: list[list[Span]] = [[] for _ in texts]
        text_indices = tokens.codes.owners
        for label, first, last in zip(
            labels[starts], indices[starts], indices[ends], strict=True
        ):
            span = Span(
                KINDS[label // 2], int(tokens.starts[first]), int(tokens.ends[last])
            )
            spans_by_text[text_indices[first]].append(span)
        return spans_by_text


def train_tagger(
    labelled: DataFrame, max_rows: int = 10_000, epochs: int = 3
) -> ShapeTagger:
    """Train a tagger on a small table of ``text`` and ``spans``, each with a kind, start and end.

    Collects at most ``max_rows`` rows, sampled by hash. Nulls are treated as empty, and spans whose
    kind is not in ``KINDS`` are ignored. A tagger trained on no rows finds no spans.
    """
    rows = (
        labelled.select(
            text_column().alias("text"), F.array_compact("spans").alias("spans")
        )
        .orderBy(F.xxhash64("text", "spans"))
        .take(max_rows)
    )
    tokens = tokenize([row.text for row in rows])
    labels = tokens.codes.with_values(np.zeros(len(tokens.starts), np.int64))
    starts = tokens.codes.with_values(tokens.starts)
    for index, row in enumerate(rows):
        for span in row.spans or ():
            if span.kind in KINDS and None not in span:
                first, end = np.searchsorted(starts[index], [span.start, span.end])
                span_labels = labels[index][first:end]
                span_labels[:] = 2 * KINDS.index(span.kind) + 2
                span_labels[:1] -= 1

    feature_ids: dict[str, int] = defaultdict(count(1).__next__)
    indices, chains = _build_feature_chains(tokens, feature_ids.__getitem__)
    return ShapeTagger(
        dict(feature_ids),
        Crf.fit(chains, labels.values[indices], _ALLOWED_TRANSITIONS, epochs),
    )


def _build_feature_chains(
    tokens: Tokens, feature_to_id: Callable[[str], int]
) -> tuple[np.ndarray, Ragged]:
    """Return the indices of candidate tokens, and their features grouped into chains."""
    # Pad both sides of each text with empty shapes, up to the window radius.
    shapes, radius = [*tokens.shapes, ""], max(WINDOW)
    positions = np.arange(len(tokens.starts)) + radius * (tokens.codes.owners + 1)
    padded = np.full(
        len(positions) + radius * (len(tokens.codes) + 1), len(tokens.shapes)
    )
    padded[positions] = tokens.codes.values

    is_anchor = np.array(["9" in shape or "@" in shape for shape in shapes])[padded]
    indices = np.flatnonzero(
        is_anchor[positions - 1] | is_anchor[positions] | is_anchor[positions + 1]
    )
    positions = positions[indices]
    ids = np.array(
        [list(map(feature_to_id, shape_features(shape))) for shape in shapes], np.int32
    )
    features = np.hstack(
        [
            ids[padded[positions + offset]] * len(WINDOW) + i
            for i, offset in enumerate(WINDOW)
        ]
    )
    chain_starts = np.flatnonzero(
        mark_run_starts(positions - np.arange(len(positions)))
    )
    return indices, Ragged(features, np.append(chain_starts, len(positions)))
