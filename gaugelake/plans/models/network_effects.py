"""Annual temperatures adjusted for the bias caused by stations opening and closing.

When cold stations close, the raw annual mean rises even if no station has warmed. This model treats
each monthly mean as a baseline per station and calendar month plus a year effect. Spark eliminates
the baselines (twelve per station), leaving one linear equation per year regardless of network size.
That small system is solved exactly on the driver.
"""

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gaugelake.elements import TEMPERATURES
from gaugelake.functions import rules
from gaugelake.operators.series import SERIES_KEY, compute_monthly_means
from gaugelake.periods import YearRange
from gaugelake.schemas import BIGINT, DOUBLE, INT, STRING, schema
from gaugelake.sources.records import from_records
from gaugelake.sources.tables import ARCHIVE_SCOPE, InputTables, ReportScope

ADJUSTED_YEARS_SCHEMA = schema(
    year=INT,
    element=STRING,
    station_months=BIGINT,
    raw_temp_c=DOUBLE,
    adjusted_temp_c=DOUBLE,
)


def network_adjusted_temperature(
    spark: SparkSession, tables_dir: str, scope: ReportScope = ARCHIVE_SCOPE
) -> DataFrame:
    """Estimate the archive's annual temperatures, adjusted for changes in the station network."""
    return adjust_for_network(
        InputTables(spark, tables_dir, scope).silver(), scope.years
    )


def adjust_for_network(silver: DataFrame, years: YearRange) -> DataFrame:
    """Return each year's raw mean of monthly means and its least-squares estimate."""
    # Safe to collect: two rows per year, regardless of the number of stations.
    equations = _build_normal_equations(silver, years).collect()
    adjusted_records = []
    for element in TEMPERATURES:
        rows = [row for row in equations if row.element == element]
        if not rows:
            continue
        overall_mean_c = np.average(
            [row.raw_temp_c for row in rows],
            weights=[row.station_months for row in rows],
        )
        for row, effect in zip(rows, _solve_year_effects(rows, years)):
            adjusted_records.append(
                {**row.asDict(), "adjusted_temp_c": float(overall_mean_c + effect)}
            )
    return from_records(silver.sparkSession, adjusted_records, ADJUSTED_YEARS_SCHEMA)


def _build_normal_equations(silver: DataFrame, years: YearRange) -> DataFrame:
    """Return one row per element and year with the terms of its normal equation.

    ``departure`` sums the deviations of the year's monthly means from their baseline group means.
    ``overlap`` counts the groups shared with each of ``years``, weighted by 1 / group size.
    """
    group_members = (
        compute_monthly_means(silver.where(rules.in_years(years)), TEMPERATURES)
        .groupBy(*SERIES_KEY, "month")
        .agg(
            F.collect_list(F.struct("year", "mean_c")).alias("group"),
            F.avg("mean_c").alias("avg"),
        )
        .select("element", "avg", F.col("group.year").alias("years"), F.inline("group"))
    )
    overlap = (
        F.sum(F.array_contains("years", other_year).cast("int") / F.size("years"))
        for other_year in range(years.first, years.last + 1)
    )
    return group_members.groupBy("element", "year").agg(
        F.count("*").alias("station_months"),
        F.avg("mean_c").alias("raw_temp_c"),
        F.sum(F.col("mean_c") - F.col("avg")).alias("departure"),
        F.array(*overlap).alias("overlap"),
    )


def _solve_year_effects(equations: list[Row], years: YearRange) -> np.ndarray:
    """Return the year effects as the minimum-norm solution of the normal equations."""
    year_indices = [row.year - years.first for row in equations]
    overlap = np.array([row.overlap for row in equations])[:, year_indices]
    normal_matrix = np.diag(overlap.sum(axis=1)) - overlap

    # Effects of years connected by shared stations are identified only up to a constant. The
    # minimum-norm solution sums to zero over each connected component, and adding that constraint
    # makes the system nonsingular.
    reachability = np.linalg.matrix_power(overlap > 0, len(year_indices))
    return np.linalg.solve(
        normal_matrix + reachability, [row.departure for row in equations]
    )
