"""Tests for the weather CSV readers, using synthetic files."""

import pytest

from raincheck.errors import MalformedInput, MissingInput
from raincheck.jobs.ingest import read_weather_csv
from raincheck.sources.stored import quarantine_table
from raincheck.sources.weather_csv import (
    TEMPERATURE_COLUMNS,
    read_series,
    read_station_files,
    write_series,
)
from tests.support import make_input_df, collect_rows


def test_read_series_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "2019 [a].csv").write_text(
        '\N{BYTE ORDER MARK}date, min ,max,note\n1,2,3,"two\nlines"\n\n4,5\n'
    )
    (tmp_path / "2020.csv").write_text('\n,max,"date",min\r\n0,9,7,8\r\n')
    actual = [
        row[1:]
        for row in collect_rows(read_series(spark, tmp_path, TEMPERATURE_COLUMNS))
    ]
    assert actual == [("1", "2", "3"), ("4", "5", None), ("7", "8", "9")]


def test_series_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (-5, " 20200101\t", 'a"b', "1,5"),
        (9, None, "back\\slash", "line\nbreak"),
        (20, "#", "\xa0", None),
    ]
    write_series(
        make_input_df(spark, "daily_temperature", rows), str(tmp_path / "series")
    )
    assert (
        collect_rows(
            read_series(spark, tmp_path / "series", TEMPERATURE_COLUMNS, numbered=True)
        )
        == rows
    )


@pytest.mark.parametrize(
    "content",
    ["date,min\n1,2\n", "date,min,max\n1,2,3,4\n", "date,min,max\n1,2,3,,5\n", ""],
)
def test_malformed_series_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "faulty.csv").write_text(content)
    with pytest.raises(MalformedInput, match="faulty.csv"):
        read_series(spark, tmp_path / "faulty.csv", TEMPERATURE_COLUMNS)


@pytest.mark.parametrize(
    "lines", ['"1,2,3', '1,"2,3', '1,2,"3', '1,2,"3\n4,5,"6', '1,2,"3"x']
)
def test_read_series_rejects_malformed_quoting(spark, tmp_path, lines):
    (tmp_path / "sound.csv").write_text('date,min,max\n1,2",3\n')
    (tmp_path / "stray.csv").write_text(f"date,min,max\n{lines}\n7,8,9\n")
    with pytest.raises(MalformedInput, match="stray.csv has a quote"):
        read_series(spark, tmp_path, TEMPERATURE_COLUMNS)


def test_reads_station_files_from_per_station_directories(spark, tmp_path):
    files = {
        "north 1/rain.csv": 'note, precipitation ,date\n"a, ""b""", 0.1,20200101\n\nx,1,20200102,\nshort\n',
        "south+2/heat.csv": "date,min,max\n20200101,,50\n",
        "south+2/wrong.csv": "Date,min,max\n20200101,1,2\n",
    }
    for relative_path, content in files.items():
        (tmp_path / "in" / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / relative_path).write_text(content)

    readings_df = read_weather_csv(
        spark, "unused", output=tmp_path, files=tmp_path / "in"
    )
    assert collect_rows(readings_df.drop("file_name")) == [
        (2, "north 1", "20200101", None, None, " 0.1"),
        (5, "north 1", None, None, None, None),
        (7, "south+2", "20200101", None, "50", None),
    ]
    assert collect_rows(
        quarantine_table(spark, tmp_path, "weather_files").read(), "header"
    ) == [("Date,min,max",)]
    assert collect_rows(
        quarantine_table(spark, tmp_path, "weather_lines").read(), "line"
    ) == [("x,1,20200102,",)]


def test_missing_station_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInput, match="absent"):
        read_station_files(spark, tmp_path / "absent")
