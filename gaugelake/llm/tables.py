"""Readers for the corpus tables: ``<table>.parquet`` files or directories under a common root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Target Parquet bytes per task, about a few seconds of work.
TASK_BYTES = 2 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A single small file has one row group and would be processed by one task, so it is
    repartitioned for parallelism.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    num_partitions = (
        docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() // TASK_BYTES
    )
    if (
        1 < num_partitions <= spark.sparkContext.defaultParallelism
        and len(docs.inputFiles()) == 1
    ):
        return docs.repartition(num_partitions, "doc_id")
    return docs


def documents_version(spark: SparkSession, tables_dir: str) -> str:
    """Return a digest that changes when a documents file is added, replaced or removed."""
    files = spark.read.format("binaryFile").load(f"{tables_dir}/documents.parquet")
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(digest)).first()[0]


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{tables_dir}/pages.parquet")
