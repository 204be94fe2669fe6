"""Registration of the lakehouse tables in the Spark catalog for SQL access."""

import json
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.operators.gold import GOLD_TABLES
from gaugelake.periods import Month
from gaugelake.sinks.files import FileSystem
from gaugelake.sinks.lakehouse import gold_table, silver_table
from gaugelake.sinks.table import ParquetTable

SILVER_NAME = "silver_observations"
TABLE_NAMES = (SILVER_NAME, *GOLD_TABLES)


def register_tables(
    spark: SparkSession, database: str, silver_path: str, gold_path: str
) -> list[str]:
    """Register Silver and Gold as external tables, and list the database's tables.

    No data is copied. Rerun after a load to make new partitions visible. Raises an error if a
    table of the same name is already registered at a different location.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_validate_identifier(database)}")
    _register_table(f"{database}.{SILVER_NAME}", silver_table(spark, silver_path))
    for name in GOLD_TABLES:
        _register_table(f"{database}.{name}", gold_table(spark, gold_path, name))
    return list_tables(spark, database)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted names of a database's tables, excluding temporary views."""
    tables_df = spark.sql(f"SHOW TABLES IN {_validate_identifier(database)}").where(
        ~F.col("isTemporary")
    )
    return sorted(row.tableName for row in tables_df.collect())


def count_registered_rows(
    spark: SparkSession, database: str, month: Month
) -> DataFrame:
    """Count each registered table's rows, non-empty partitions and rows in ``month`` using SQL.

    ``month_rows`` is null for tables without a ``month`` column.
    """
    period = Month.checked(*month)
    count_dfs = []
    for name in TABLE_NAMES:
        table = f"{_validate_identifier(database)}.{name}"
        partition_count_sql = (
            "count(DISTINCT year, month)" if name == SILVER_NAME else "0"
        )
        has_month = "month" in spark.table(table).columns
        month_rows_sql = (
            "count_if(year = :year AND month = :month)" if has_month else "NULL"
        )
        query = f"""
            SELECT :name AS table_name,
                   count(*) AS row_count,
                   bigint({partition_count_sql}) AS partition_count,
                   bigint({month_rows_sql}) AS month_rows
            FROM {table}
        """
        count_dfs.append(spark.sql(query, args={"name": name, **period._asdict()}))
    return reduce(DataFrame.unionByName, count_dfs)


def _register_table(name: str, table: ParquetTable) -> None:
    spark = table.spark
    location = table.files.qualified(table.path)
    if not table.exists():
        raise FileNotFoundError(f"cannot register {name}: {location} does not exist")

    if not spark.catalog.tableExists(name):
        partition_clause = f"PARTITIONED BY ({', '.join(table.partition_by)})"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""
            CREATE TABLE {name} ({table.schema.toDDL()}) USING parquet
            {partition_clause if table.partition_by else ""} LOCATION '{escaped_location}'
        """)
    elif _get_table_location(spark, name) != location:
        raise ValueError(
            f"{name} is already registered over {_get_table_location(spark, name)}"
        )

    if table.partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def _get_table_location(spark: SparkSession, name: str) -> str:
    metadata = json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
    return FileSystem(spark, metadata["location"]).qualified(metadata["location"])


def _validate_identifier(database: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise ValueError(
            f"a database name has only letters, digits and underscores: {database!r}"
        )
    return database
