"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake.sources.records import from_records

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row_key size shingles name content head place run kept ids piece start length offset spans "
    "score Shard position host line words count salt decoded n_tokens n_words a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Two  words\n",
    "two words",
    "Été à İstanbul, ΟΔΟΣ, straße, e\u0301 and \u212a",
    "ÉTÉ à İstanbul, ΟΔΟΣ, straße, e\u0301 and \u212a",
    "no\u00a0break\u2003wide\u0085next\x1cfield\u200bzero",
    "漢字かな 😀👩‍👩‍👧 \x00 nul \U0010ffff",
    "12345 6.7 #$% <|endoftext|> it's x<|startoftext|>y <|ENDOFTEXT|> 'll ''s",
    "\n\nline\n\nline\nline \n \n  indented  \n",
    "x" * 30_000,
    "la " * 20_000,
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples; missing fields are null."""
    schema = StructType.fromDDL(DOCUMENTS_SCHEMA)
    records = [
        dict(zip(schema.names, row)) | {"n_chars": len(row[1] or "")} for row in rows
    ]
    return from_records(spark, records, schema)


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts, a long text, duplicate rows, null IDs and an ID with two texts."""
    rng = random.Random(1)
    long_text, duplicate_text, null_id_text = (
        generate_text(rng, num_words) for num_words in (40_000, 30, 30)
    )
    return [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        *[(100, duplicate_text)] * 3,
        (-5, generate_text(rng, 25)),
        (-5, generate_text(rng, 25)),
        (None, null_id_text),
        (2**63 - 1, null_id_text),
        (None, generate_text(rng, 25)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` edits, each replacing a word with zero to two random words."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_text(rng, rng.randrange(3)).split()
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
