"""Test data builders. All stations, observations and malformed lines are synthetic."""

import math
import random
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugelake import schemas
from gaugelake.operators.cleaning import to_silver
from gaugelake.periods import YearRange

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
HOT_STATION_ID = "AAV99999999"

TABLE_SCHEMAS = {
    "bronze_observations": schemas.BRONZE,
    "landing_lines": schemas.LANDING_LINES,
    "stations": schemas.STATIONS,
    "countries": schemas.COUNTRIES,
    "run_requests": schemas.RUN_REQUESTS,
}

INVALID_DATES = (
    *(
        "",
        " ",
        "2015011",
        "201501011",
        "2015-1-1",
        "2015-01-01",
        " 2015011",
        "2015011 ",
    ),
    *(
        "+2015011",
        "20150101 ",
        "2015010T",
        "20150229",
        "21000229",
        "20150431",
        "20151301",
    ),
    *("20150001", "20150100", "00000101", "２０１５０１０１", "obs_date"),
)
EDGE_CASE_IDS = (
    None,
    "",
    " ",
    "A",
    "aa000000001",
    " AA000000001",
    "aa000000002 ",
    "ＡZ",
    "𝔸Z",
)


def make_report(
    station_id: str | None,
    day: date | str | None,
    element: str | None,
    value: int | None,
    q_flag: str | None = None,
    s_flag: str | None = None,
) -> tuple:
    """Return one Bronze row."""
    obs_date = f"{day:%Y%m%d}" if isinstance(day, date) else day
    return station_id, obs_date, element, value, None, q_flag, s_flag, None


def to_csv_line(row: Sequence[object]) -> str:
    """Format a Bronze row as a CSV line."""
    return ",".join("" if field is None else str(field) for field in row)


def days(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def utc(*parts: int) -> datetime:
    """Return a timezone-aware UTC datetime."""
    return datetime(*parts, tzinfo=timezone.utc)


def make_landing_rows(
    file_id: int,
    month: int,
    arrived_at: datetime,
    lines: Iterable[str],
    delivery: int = 1,
) -> list[tuple]:
    """Return the landing rows for a file delivered for the given month of 2020."""
    file_metadata = (f"landing/2020/{month:02d}/", "2020.csv001", delivery, arrived_at)
    return [
        (file_id, line_no, *file_metadata, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from tuples."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_silver_df(spark: SparkSession, bronze_rows: Iterable[tuple]) -> DataFrame:
    """Create a Silver DataFrame by cleaning the given Bronze rows."""
    return to_silver(make_df(spark, bronze_rows, schemas.BRONZE), YearRange.to_date())


def write_lines(path: Path, *lines: str) -> None:
    """Write lines to a text file, creating parent directories if needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")


def append_to_table(folder: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Append one Parquet file to an input table in ``folder``."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[table_name]), path)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all five input tables, empty by default, and return their directory."""
    for table_name in TABLE_SCHEMAS:
        append_to_table(folder, table_name, tables.get(table_name, ()))
    return str(folder)


def get_data_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the modification time of each Parquet data file in a table, keyed by relative path."""
    paths = (path.relative_to(folder) for path in Path(folder).rglob("*.parquet"))
    data_files = (
        path for path in paths if not any(part.startswith("_") for part in path.parts)
    )
    return {str(path): Path(folder, path).stat().st_mtime_ns for path in data_files}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return small input tables that cover every analysis and every kind of data quality issue."""
    rng = random.Random(7)
    return {
        "bronze_observations": _make_edge_case_archive(rng),
        "landing_lines": _make_edge_case_landing_zone(rng),
        "stations": [
            ("AA000000001", 60.0, 179.95, 10.0, "West of the date line"),
            ("AA000000002", 60.05, -179.95, -999.9, "East of the date line"),
            ("AB000000003", 60.05, -179.95, None, None),
            ("BB000000004", -45.0, 170.0, 5.0, "Südinsel "),
            ("BB000000005", 89.9, 180.0, 0.0, "Near the pole"),
            ("CC000000006", 90.0, 12.0, 0.0, "On the pole"),
            ("CC000000007", math.nan, 0.0, 0.0, "No latitude"),
            ("CC000000008", -91.0, -999.9, 0.0, "Off the map"),
            (HOT_STATION_ID, None, None, None, "Volunteers"),
        ],
        "countries": [("AA", "Aland, Upper "), ("BB", "Bélan"), ("ZZ", "Nowhere")],
        "run_requests": [
            (1, utc(2020, 2, 2, 6), "schedule", 2020, 1, False),
            (2, utc(2020, 2, 2, 6), "schedule", 2020, 1, None),
            (3, utc(2020, 1, 1), "manual", 2020, 2, True),
            (4, utc(2020, 3, 2, 6), "schedule", 2020, 2, False),
            (5, utc(2020, 4, 2, 6), "schedule", 2020, 3, False),
            (6, utc(2020, 6, 1), "manual", 2020, 2, True),
            (7, utc(2020, 6, 2), "manual", 2020, 3, True),
            (8, utc(2020, 6, 3), "retry", 2020, 3, False),
            (9, utc(2020, 6, 4), "manual", None, 3, True),
            (10, utc(2020, 6, 4), "manual", 2020, 13, False),
            (11, utc(2020, 6, 4), "manual", 2020, None, False),
            (12, utc(2020, 6, 4), "manual", -5, 1, False),
        ],
    }


def _make_edge_case_archive(rng: random.Random) -> list[tuple]:
    spans = {
        "AA000000001": (date(2009, 12, 1), date(2016, 3, 31)),
        "AA000000002": (date(2015, 1, 1), date(2015, 12, 31)),
        "AB000000003": (date(2015, 6, 1), date(2016, 8, 31)),
        "BB000000004": (date(2016, 7, 1), date(2020, 1, 5)),
        "BB000000005": (date(2012, 1, 1), date(2012, 3, 31)),
    }
    rows = [
        row
        for station_id, span in spans.items()
        for row in _generate_weather(rng, station_id, *span)
    ]
    rows += _generate_weather(rng, "BB000000005", date(2018, 1, 1), date(2018, 2, 28))
    for _ in range(150):
        rows += _generate_weather(
            rng, HOT_STATION_ID, date(2019, 5, 25), date(2019, 6, 10)
        )
    for station_id in EDGE_CASE_IDS:
        rows += _generate_weather(rng, station_id, date(2016, 2, 27), date(2016, 3, 1))
    flatline_dates = days(date(2010, 12, 28), date(2011, 1, 8))
    rows += [make_report("AA000000001", day, "TMAX", 333) for day in flatline_dates]
    for day, value in zip(
        days(date(2014, 1, 30), date(2014, 2, 4)), [INT_MAX, INT_MIN] * 3
    ):
        rows += [
            make_report("XX", day, element, value)
            for element in ("TMAX", "PRCP", "SNOW")
        ] * 2
        rows.append(make_report("XX", day, "TMIN", -1 - value))
    rows += [
        make_report("AA000000001", text, "TMAX", 1)
        for text in (*INVALID_DATES, None, "00010101")
    ]
    rows += [
        make_report("AA000000001", "20150101", name, 1)
        for name in (None, "", "tmax", " TMAX")
    ]
    rows += [
        (None,) * 8,
        ("AA000000001", "20150101", "SNOW", 0, "", "", "", 'a "wet", grey day\\'),
    ]
    rng.shuffle(rows)
    return rows


def _make_edge_case_landing_zone(rng: random.Random) -> list[tuple]:
    def make_lines(month: int, first_day: int, last_day: int) -> list[str]:
        span = date(2020, month, first_day), date(2020, month, last_day)
        station_ids = ["AA000000001", "BB000000004", None, *[HOT_STATION_ID] * 3]
        return [
            to_csv_line(row)
            for station_id in station_ids
            for row in _generate_weather(rng, station_id, *span)
        ]

    malformed_lines = [
        *(
            "",
            "   ",
            ",,,,,,,",
            "station_id,obs_date,element,value,m_flag,q_flag,s_flag,obs_time",
        ),
        *(
            f"AA000000002,{text},PRCP,30,,,,"
            for text in (*INVALID_DATES, "99991231", "20150610")
        ),
        *(
            f"AA000000002,20200105,SNOW,{text},,,,"
            for text in ("M", "1.5", " 12", "+00012", 2**31)
        ),
        *(
            f"XX,20200106,{name},{INT_MAX},,,,"
            for name in ("TMAX", "PRCP", "SNOW", "SNOW")
        ),
        *(
            f"XX,20200106,TMIN,{INT_MIN},,,,",
            f"XX,20200107,PRCP,{INT_MAX}",
            "XX,20200107",
        ),
        *(
            "XX;20200107;PRCP;5;;;;",
            "XX,20200108,PRCP,15,, ,,",
            "XX,20200109,PRCP,15,,,,,extra",
        ),
        *(
            '"X,X","20200110","PRCP","15","","","a ""b""",""',
            "AA000000001,20150101,SNOW,7,,X,,",
        ),
    ]
    late_january_lines = make_lines(1, 29, 31)
    files = [
        make_landing_rows(11, 1, utc(2020, 1, 15, 23, 59, 59), make_lines(1, 1, 16)),
        make_landing_rows(4, 1, utc(2020, 2, 2, 6), make_lines(1, 17, 28)),
        make_landing_rows(7, 1, utc(2020, 2, 2, 6), malformed_lines),
        make_landing_rows(9, 1, utc(2020, 2, 2, 6, 0, 0, 1), late_january_lines),
        make_landing_rows(2, 1, utc(2020, 2, 3), late_january_lines),
        make_landing_rows(
            5, 2, utc(2020, 3, 1), make_lines(2, 1, 20) + make_lines(1, 10, 10)
        ),
        make_landing_rows(6, 3, utc(2020, 3, 2), make_lines(2, 21, 29)),
        make_landing_rows(8, 3, utc(2020, 4, 1), make_lines(3, 1, 10)),
        make_landing_rows(1, 2, utc(2020, 5, 1), make_lines(2, 5, 25), delivery=3),
        make_landing_rows(3, 2, utc(2020, 5, 2), make_lines(2, 1, 3), delivery=2),
        make_landing_rows(10, 3, utc(2020, 5, 3), [" "], delivery=2),
        make_landing_rows(12, 13, utc(2020, 5, 4), make_lines(4, 1, 2)),
    ]
    return [row for file in files for row in file]


def _generate_weather(
    rng: random.Random, station_id: str | None, start_date: date, end_date: date
) -> Iterator[tuple]:
    """Yield noisy seasonal observations with a 2013 level shift, gaps, flags, spikes and duplicates."""
    for day in days(start_date, end_date):
        mean_temp = (
            60
            - 130 * math.cos(day.timetuple().tm_yday / 58.1)
            + 25 * (day.year >= 2013)
        )
        precipitation = max(0, round(rng.gauss(10, 60)))
        true_values = {
            "TMAX": round(rng.gauss(mean_temp + 35, 35)),
            "TMIN": round(rng.gauss(mean_temp - 35, 35)),
            "PRCP": precipitation,
            "SNOW": precipitation if mean_temp < 0 else 0,
        }
        for element, true_value in true_values.items():
            for _ in range(rng.choices([0, 1, 2, 3], [60, 930, 8, 2])[0]):
                value = rng.choices(
                    [true_value, true_value + 400, -9999, None], [995, 2, 1, 2]
                )
                q_flag = rng.choices([None, "", " ", "G"], [90, 8, 1, 1])
                s_flag = rng.choice([None, "", "a", "A"])
                yield make_report(station_id, day, element, value[0], q_flag[0], s_flag)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
