"""Every report with reference SQL matches its result and uses a scalable physical plan."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from gaugelake.reports import REPORTS
from gaugelake.sql import has_statement, build_statement
from tests.comparison import assert_matches_sql, run_checks_concurrently
from tests.query_plans import physical_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Coalesce "
)


def assert_scalable(df):
    assert not re.findall(UNSCALABLE_OPERATORS, physical_plan(df))


@pytest.fixture(scope="module")
def checks(request, spark, tables_dir):
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_parquet(writer, *args, **kwargs)

    def check_report(name):
        result_df = REPORTS[name](spark, tables_dir)
        assert_scalable(result_df)
        assert_matches_sql(result_df, build_statement(REPORTS[name]), tables_dir)

    # Streams and jobs return a plain scan, so also check the plan of every DataFrame they write.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield from run_checks_concurrently(request, check_report)


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if has_statement(REPORTS[name])]
)
def test_report_matches_reference_sql(checks, name):
    checks[name].result()
