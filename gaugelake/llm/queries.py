"""Queries that run each operator on a full corpus table with its production parameters.

Large outputs, such as token ids, are reduced to checksums so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm import packing
from gaugelake.llm.bpe.coding import encode_and_decode
from gaugelake.llm.bpe.tokenizer import BpeTokenizer, tokenizer_path
from gaugelake.llm.exact_dedup import find_exact_duplicates
from gaugelake.llm.jaccard.join import find_near_duplicates
from gaugelake.llm.language import identify_languages, train_language_model
from gaugelake.llm.masked_lm.scoring import score_documents
from gaugelake.llm.masked_lm.training import train_masked_model
from gaugelake.llm.pii.detection import find_personal_data
from gaugelake.llm.pii.examples import generate_labelled_examples
from gaugelake.llm.pii.patterns import PATTERNS
from gaugelake.llm.pii.tagger import train_tagger
from gaugelake.llm.quality import apply_quality_rules
from gaugelake.llm.sharding import shard_documents
from gaugelake.llm.tables import read_documents, read_pages
from gaugelake.llm.url_filter import UrlRule, classify_urls, default_blocklist_rules
from gaugelake.sinks.scratch import scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SHARDS = 8
SITE_RULES = (
    UrlRule.site("allow", "org", "/"),
    UrlRule.site("block", "example.org", "/es/"),
    UrlRule.site("block", "example.org", "/en/1"),
    UrlRule.site("allow", "com", "/fr/"),
    UrlRule.site("block", "com", "/de/"),
)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's component and links at 80% Jaccard similarity of 5-word shingles."""
    return find_near_duplicates(read_documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that are short, repetitive, or have too little
    text left after their source's boilerplate lines are removed."""
    return apply_quality_rules(read_documents(spark, tables_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_removed_lines", "n_words_left"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the location of each chunk."""
    docs = read_documents(spark, tables_dir)
    chunks = packing.chunk_documents(
        docs, BpeTokenizer(tokenizer_path(PACKING_TOKENIZER))
    )
    chunk_checksums = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_chunks(chunk_checksums, docs.count())


def shard_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by bytes; ``slot`` is the position in a shard."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_documents(spark, tables_dir).withColumn("text_crc32", checksum)
    return shard_documents(docs, SHARDS, scratch_path(spark, "slot-map")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""
    tagger = train_tagger(generate_labelled_examples(spark))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_documents(spark, tables_dir), tagger).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    tokenizer = BpeTokenizer(tokenizer_path(WORD_TOKENIZER))
    return encode_and_decode(read_documents(spark, tables_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, tables_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(docs.where(~is_held_out))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the largest id in each group."""
    groups = find_exact_duplicates(read_documents(spark, tables_dir), keep="largest")
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page's URL by the site rules, falling back to the host keyword blocklist."""
    classified = classify_urls(
        read_pages(spark, tables_dir), [*SITE_RULES, *default_blocklist_rules()]
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def pseudo_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a masked language model on all documents and use it to score each one."""
    docs = read_documents(spark, tables_dir)
    scored = score_documents(docs, train_masked_model(docs))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "perplexity")
