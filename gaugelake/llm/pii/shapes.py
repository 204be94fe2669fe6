"""Tokenisation and word-shape features: ``Jo.b7@x.org`` has the shape ``Aa.a9@a.aaa``."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gaugelake.llm.common.ragged import Ragged, mark_run_starts
from gaugelake.llm.common.words import as_list, code_points

# These characters are part of a word when they appear between letters or digits.
_CONNECTORS = list(b"%+-./:@_")
# End of the Latin range. All higher code points map to a single symbol class.
_LATIN_END = 0x250


class Tokens(NamedTuple):
    """Each text's tokens as ``codes`` indexing ``shapes``, with their offsets in the text."""

    shapes: list[str]
    codes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def _shape_of(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    if character.isspace():
        return " "
    return "9" if character.isdecimal() else character if character.isascii() else "~"


_SHAPES = np.array(
    [ord(_shape_of(chr(point))) for point in range(_LATIN_END)] + [ord("~")], "u1"
)


def tokenize(texts: list[str]) -> Tokens:
    """Split texts into words and runs of one symbol. Shapes keep a leading space, if present."""
    points = code_points([f" {text} " for text in texts])
    classes = _SHAPES[np.minimum(points.values, _LATIN_END)]
    is_alnum = np.isin(classes, list(b"Aa9"))
    is_infix = (
        np.isin(classes, _CONNECTORS) & np.roll(is_alnum, 1) & np.roll(is_alnum, -1)
    )
    is_prefix = (classes == ord("+")) & (np.roll(classes, -1) == ord("9"))
    runs = np.flatnonzero(
        mark_run_starts(np.where(is_alnum | is_infix | is_prefix, ord("a"), classes))
    )
    is_token = classes[runs[:-1]] != ord(" ")
    starts = runs[:-1][is_token]
    ends = runs[1:][is_token]

    bounds = np.column_stack([starts - (classes[starts - 1] == ord(" ")), ends]).ravel()
    segments = (
        Ragged(classes, np.append(bounds, len(classes))).to_binary().view(pa.string())
    )
    shapes = segments[::2].dictionary_encode()
    codes = Ragged(shapes.indices.to_numpy(), np.searchsorted(starts, points.offsets))
    text_starts = points.offsets[codes.owners] + 1
    return Tokens(
        as_list(shapes.dictionary), codes, starts - text_starts, ends - text_starts
    )


def shape_features(raw_shape: str) -> list[str]:
    """Return the features of a token's shape, from most specific to most general."""
    shape = raw_shape.lstrip(" ")
    classes = "".join(sorted(set(shape)))
    short_shape = re.sub(r"(.)\1+", r"\1", shape)
    return [
        f"shape {shape if len(shape) <= 20 else 'long'}",
        f"outline {short_shape if len(short_shape) <= 8 else 'busy'}",
        f"digits {classes} {min(shape.count('9'), 20)}",
        f"length {classes} {min(len(shape) // 4, 8)}",
        f"connectors {classes.replace('A', '').replace('a', '').replace('9', '')}",
        f"spacing {raw_shape != shape} {classes}",
    ]
