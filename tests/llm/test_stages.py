"""Test that an interrupted run resumes after its last completed stage unless the input changed."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gaugelake.llm.stages import run_stages
from tests.llm.corpora import make_documents_df, collect_row_counts


def drop_nulls(spark, docs, tables_dir):
    return docs.where("text IS NOT NULL")


def shout(spark, docs, tables_dir):
    return docs.withColumn("text", F.upper("text"))


def fail_while_writing(spark, docs, tables_dir):
    return docs.withColumn("text", F.raise_error("text").cast("string"))


@pytest.fixture
def store(spark, tmp_path):
    path = str(tmp_path / "documents.parquet")
    return lambda rows: make_documents_df(spark, rows).write.parquet(
        path, mode="append"
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_with(last_stage):
        stages = [("filter", drop_nulls), ("edit", last_stage)]
        return run_stages(spark, stages, str(tmp_path), str(tmp_path / "out"))

    return run_with


def test_reruns_only_incomplete_stages(spark, store, run):
    store([(1, "one"), (2, None)])
    with pytest.raises(PySparkException):
        run(fail_while_writing)

    reports = run(shout)
    assert [(r.rows_in, r.rows_out, r.was_reused) for r in reports] == [
        (2, 1, True),
        (1, 1, False),
    ]
    assert collect_row_counts(
        spark.read.parquet(reports[-1].path), "doc_id", "text"
    ) == {(1, "ONE"): 1}
    assert run(fail_while_writing) == [
        report._replace(was_reused=True) for report in reports
    ]


def test_new_documents_invalidate_all_stages_and_preserve_previous_outputs(
    spark, store, run
):
    store([])
    initial_reports = run(shout)
    store([(1, "one"), (1, "one")])
    assert [(report.rows_out, report.was_reused) for report in run(shout)] == [
        (2, False)
    ] * 2
    assert spark.read.parquet(initial_reports[-1].path).count() == 0
