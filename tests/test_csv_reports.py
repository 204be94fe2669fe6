"""Tests for reading raw CSV. All lines, including the deliberately malformed ones, are synthetic."""

import csv
import gzip
import random
import re

from gaugelake.periods import Month
from gaugelake.sources.csv_reports import list_delivered_months, read_reports
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.made_up import INT_MAX, INT_MIN, write_lines

VALID_LINES = {
    "a,20200101,TMAX,55,T,G,W,0700": (
        "a",
        "20200101",
        "TMAX",
        55,
        "T",
        "G",
        "W",
        "0700",
    ),
    'b,2020-1-1,tmax,+00012,,"",,': (
        "b",
        "2020-1-1",
        "tmax",
        12,
        None,
        None,
        None,
        None,
    ),
    '"c","1","2","-3"," ",,,"é, ""x"""': ("c", "1", "2", -3, " ", None, None, 'é, "x"'),
    "d , 1,2 ,, , ,\\,\\N": ("d ", " 1", "2 ", None, " ", " ", "\\", "\\N"),
    "#e,null,NaN,,,,,": ("#e", "null", "NaN", None, None, None, None, None),
    ",,,,,,,": (None,) * 8,
}
CORRUPT_LINES = {
    "f,20200101,SNOW,10": ("f", "20200101", "SNOW", 10, None, None, None, None),
    "g,1,2,3,4,5,6,7,8": ("g", "1", "2", 3, "4", "5", "6", "7"),
    "h,1,2,12.5,,,S,": ("h", "1", "2", None, None, None, "S", None),
    "i,1,2, 12,,,,": ("i", "1", "2", None, None, None, None, None),
    "j,1,2,2147483648,,,,": ("j", "1", "2", None, None, None, None, None),
    "k;1;2;3;;;;": ("k;1;2;3;;;;", *(None,) * 7),
    "l,1,2,3,4,5,6,7" + "," * 30_000: ("l", "1", "2", 3, "4", "5", "6", "7"),
}


def test_reads_one_row_per_line_and_flags_corrupt_records(spark, tmp_path):
    write_lines(tmp_path / "2020.csv001", *VALID_LINES, "", "   ", *CORRUPT_LINES)
    rows = collect_sorted_rows(read_reports(spark, str(tmp_path), keep_corrupt=True))

    expected = [(*fields, None) for fields in VALID_LINES.values()]
    expected += [(*fields, line) for line, fields in CORRUPT_LINES.items()]
    assert set(rows) == set(expected)
    assert len(rows) == len(expected)


def test_csv_writer_output_round_trips(spark, tmp_path):
    rng = random.Random(2)
    tokens = [*'a ,"#;+-07\\\t\0é𝔸１\u2028', "null", str(INT_MAX), str(INT_MIN)]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(3))) for _ in range(8)]
        for _ in range(4_000)
    ]
    with open(tmp_path / "random.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_MINIMAL).writerows(records[::2])
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(records[1::2])

    def to_expected_row(record):
        fields = [field or None for field in record]
        is_int = (
            re.fullmatch("[+-]?[0-9]+", record[3])
            and INT_MIN <= int(record[3]) <= INT_MAX
        )
        return *fields[:3], int(record[3]) if is_int else None, *fields[4:]

    assert_same_rows(
        collect_sorted_rows(read_reports(spark, str(tmp_path))),
        list(map(to_expected_row, records)),
    )


def test_unclosed_quote_does_not_consume_next_line(spark, tmp_path):
    write_lines(tmp_path / "cut", 'a,"20200101,TMAX', "b,20200101,TMAX,1,,,,")
    assert collect_sorted_rows(
        read_reports(spark, str(tmp_path)).select("station_id")
    ) == [("a",), ("b",)]


def test_reads_files_regardless_of_name_depth_or_line_endings(spark, tmp_path):
    write_lines(tmp_path / "no_ending", "a,,,1,,,,0700\r")
    write_lines(tmp_path / "deeper" / "2010.csv042", "b,,,2,,,,0800")
    (tmp_path / "2011.csv.gz").write_bytes(gzip.compress(b"c,,,3,,,,0900"))

    reports_df = read_reports(spark, str(tmp_path)).select("value", "obs_time")
    assert collect_sorted_rows(reports_df) == [(1, "0700"), (2, "0800"), (3, "0900")]


def test_list_delivered_months_ignores_invalid_folder_names(spark, tmp_path):
    for folder in ("2020/12", "2021/01", "2020/02", "2020/13", "2020/3", "tmp/01"):
        (tmp_path / folder).mkdir(parents=True)
    months = list_delivered_months(spark, str(tmp_path))
    assert months == [Month(2020, 2), Month(2020, 12), Month(2021, 1)]
