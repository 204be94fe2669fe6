"""Synthetic labelled sentences, for users without training data of their own.

All values are randomly generated from templates and are not real PII. In a template, ``#`` is a
digit, ``N`` a number up to 255, ``w`` a word, ``U`` an uppercase letter, ``x`` and ``X`` a
hexadecimal digit, and ``z`` a letter or digit; ``{n}`` repeats the preceding character n times.
"""

import random
import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugelake.llm.pii.patterns import Span
from gaugelake.sources.records import from_records

# Common formats for each kind of PII, pipe-separated.
PII_FORMATS = {
    "email": "w@w.w|w.w@w.w|w##@w.w|w_w@w.w.w|Uw.Uw@w-w.w|w+w@w#.w|w.##@w.w.w|UUUU.UU#@UUUUU.UUU",
    "ip": "N.N.N.N|N.N.N.N|x{4}:x{4}:x{4}:x{4}:x{4}:x{4}:x{4}:x{4}|####:xxx:x:x:xx:xxxx:xxx:xxxx",
    "card": "#{16}|#{15}|#### #### #### ####|####-####-####-####|#### ###### #####",
    "phone": (
        "+# (###) ###-####|(###) ###-####|###-###-####|###.###.####|#-###-###-####"
        "|+## ## #### ####|+## # ## ## ## ##|+#{11}|+## ### #{7}|### ### ####|####/#{7}"
    ),
    "iban": "UU#{20}|UU## #### #### #### #### ##|UU##UUUU#{14}|UU## UUUU #### #### #### ##",
    "ssn": "###-##-####",
    "secret": "x{32}|x{40}|x{64}|X{32}|X{40}|z{32}|z{40}|w_z{36}|w-z{24}",
}
# Negative examples: counts, dates, times, prices, versions and references.
NON_PII_FORMATS = (
    "#|##|###|####|#####|#{6}|#{8}|#.#|#.##|##.##|#.#.#|#.##.#|v#.#|#,###|#,###,###|##%|$##.##"
    "|####-##-##|##/##/####|##.##.####|##:##|##:##:##|####-####|##-##|###-###|(####)|[##]|(##)"
    "|+#|+##|-#.#|w#|Uw##|U#|UU###|UUU-####|w-##|##w|x{7}|w.w/w/####|w_##.w|# # #|## ## ####"
    "|###-#-##-######-#|#.#{6}|@w|#### ####"
)
# (prefix, suffix) pairs that can surround a value.
CONTEXT_AFFIXES = (
    *[("", "")] * 6,
    *(("", suffix) for suffix in (".", ",", ";", "!!", "?", "***", " |")),
    *(
        ("(", ")"),
        ("<", ">"),
        ('"', '"'),
        ("w: ", ""),
        ('w = "', '"'),
        ("w=", "&"),
        ("'", "',"),
    ),
)

_ALPHABETS = {
    "#": string.digits,
    "N": list(map(str, range(256))),
    "U": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "z": string.ascii_letters + string.digits,
}
_PLAIN_WORDS = ("w", "w", "w", "w", "w,", "w.", "Uw", "UUU")
_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def generate_labelled_examples(
    spark: SparkSession, count: int = 1500, seed: int = 0
) -> DataFrame:
    """Return ``count`` synthetic sentences as ``text``, labelled with their PII ``spans``."""
    records = [
        {"text": text, "spans": [span._asdict() for span in spans]}
        for text, spans in generate_synthetic_sentences(count, seed)
    ]
    return from_records(spark, records, StructType.fromDDL(_SCHEMA))


def generate_synthetic_sentences(
    count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield random sentences and their spans. Each has three values; about half of all are PII."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = "", []
        for _ in range(3):
            kind = rng.choice(list(PII_FORMATS)) if rng.random() < 0.55 else None
            templates = PII_FORMATS.get(kind, NON_PII_FORMATS).split("|")
            value = _fill_template(rng.choice(templates), rng)
            prefix, suffix = rng.choice(CONTEXT_AFFIXES)
            text += _fill_template(prefix, rng)
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            words = rng.choices(_PLAIN_WORDS, k=rng.randrange(6))
            text += value + _fill_template(" ".join([suffix, *words, ""]), rng)
        yield text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    def sample(symbol: str) -> str:
        if symbol == "w":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 11)))
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    return "".join(
        map(sample, re.sub(r"(.)\{(\d+)\}", lambda m: m[1] * int(m[2]), template))
    )
