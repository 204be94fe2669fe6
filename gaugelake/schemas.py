"""Explicit schemas for the input tables and the three layers. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Return a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The eight fields of a raw report, in the column order of the headerless CSV files.
BRONZE = schema(
    station_id=STRING,
    obs_date=STRING,
    element=STRING,
    value=INT,
    m_flag=STRING,
    q_flag=STRING,
    s_flag=STRING,
    obs_time=STRING,
)

SILVER = schema(
    station_id=STRING,
    obs_date=DATE,
    element=STRING,
    value=INT,
    m_flag=STRING,
    q_flag=STRING,
    s_flag=STRING,
    obs_time=STRING,
    country_code=STRING,
    year=INT,
    month=INT,
)

ANNUAL_TEMPERATURE_TRENDS = schema(
    year=INT,
    element=STRING,
    avg_temp_c=DOUBLE,
    min_temp_c=DOUBLE,
    max_temp_c=DOUBLE,
    record_count=BIGINT,
)

MONTHLY_PRECIPITATION = schema(
    year=INT,
    month=INT,
    element=STRING,
    total_mm=DOUBLE,
    avg_mm=DOUBLE,
    station_count=BIGINT,
    record_count=BIGINT,
)

STATION_COVERAGE = schema(
    year=INT,
    active_stations=BIGINT,
    total_records=BIGINT,
    elements_covered=ArrayType(STRING),
    countries_covered=BIGINT,
)

LANDING_LINES = schema(
    file_id=BIGINT,
    line_no=BIGINT,
    folder=STRING,
    file_name=STRING,
    delivery=INT,
    arrived_at=TIMESTAMP,
    line_text=STRING,
)

STATIONS = schema(
    station_id=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    elevation_m=DOUBLE,
    station_name=STRING,
)

COUNTRIES = schema(country_code=STRING, country_name=STRING)

RUN_REQUESTS = schema(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    origin=STRING,
    run_year=INT,
    run_month=INT,
    reprocess=BOOLEAN,
)
