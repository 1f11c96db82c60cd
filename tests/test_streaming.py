"""Streaming results match batch results despite out-of-order records and crashes between writes."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import pmod, xxhash64

from raincheck.errors import LoadRejected
from raincheck.jobs import replaying
from raincheck.sources.tables import read_table
from raincheck.streaming.facts import start_fact_load
from raincheck.streaming.ingest import ReviewLandingSink, start_station_weather
from raincheck.streaming.runner import (
    StreamSettings,
    read_table_stream,
    read_text_stream,
)
from raincheck.streaming.summaries import WeeklyRatings
from raincheck.warehouse.merges import station_weather_table
from tests.support import (
    assert_matches_sql,
    make_input_df,
    interrupted_at,
    collect_rows,
)
from tests.tiny_city import REVIEWS


def split_out_of_order(spark, data_dir, table_name):
    """Split a table in two by line number hash, so that many rows arrive out of order within their key."""
    df = read_table(spark, data_dir, table_name)
    return [df.filter(pmod(xxhash64("line_no"), 2) == bucket) for bucket in (0, 1)]


def write_to_inbox(df, inbox):
    df.write.mode("append").parquet(str(inbox))


def crash_and_restart(start_query, table_name):
    with interrupted_at(table_name):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_backfill_rejects_inbox_used_by_another_producer(spark, small_data, tmp_path):
    (tmp_path / "inbox" / "review_lines" / "monday").mkdir(parents=True)
    with pytest.raises(LoadRejected, match="new inbox"):
        replaying.stream_review_files(spark, small_data, output=tmp_path)


def test_fact_load_rejects_batch_loaded_warehouse(spark, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    with pytest.raises(LoadRejected, match="did not load"):
        start_fact_load(
            read_table_stream(spark, tmp_path / "inbox", "reviews"), warehouse
        )


def test_weekly_ratings_reassign_review_to_week_of_lowest_line_number(spark, tmp_path):
    weekly_ratings = WeeklyRatings(spark, tmp_path)
    inbox = tmp_path / "inbox"

    def write_reviews(*reviews):
        rows = [
            (line_no, review_id, "u", "b", stars, day, None, datetime(2020, 3, 10))
            for line_no, review_id, stars, day in reviews
        ]
        write_to_inbox(make_input_df(spark, "reviews", rows), inbox)

    def start_query():
        return weekly_ratings.start(read_table_stream(spark, inbox, "reviews"))

    write_reviews(
        (5, "edited", 1.0, "2020-01-01"),
        (6, "late", 2.0, "2020-03-02"),
        (7, "wild", 1e30, "2020-03-04"),
    )
    write_reviews((8, "elsewhen", 5.0, "2020-07-06"))
    start_query().awaitTermination()
    assert collect_rows(weekly_ratings.late_reviews(), "review_id") == [
        ("edited",),
        ("late",),
    ]
    # Temporarily corrupt an unaffected partition to verify that the next batch does not read it.
    original_contents = {
        file: file.read_bytes()
        for file in tmp_path.glob("weekly_ratings*/*/period=202007/*.parquet")
    }
    assert len(original_contents) == 2
    for file in original_contents:
        file.write_bytes(b"unreadable")
    write_reviews(
        (1, "edited", 4.0, "2020-03-03"),
        (2, "wild", 3.0, "2020-03-04"),
        (9, "late", 5.0, "2020-03-09"),
    )
    crash_and_restart(start_query, "late_reviews")
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert collect_rows(weekly_ratings.summary()) == [
        ("b", date(2020, 3, 2), 2, 3.5, 1),
        ("b", date(2020, 7, 6), 1, 5.0, 0),
    ]
    assert collect_rows(weekly_ratings.late_reviews(), "review_id") == [("late",)]


def test_station_weather_matches_batch_when_one_stream_lags(
    spark, awkward_data, tmp_path
):
    table_names = ("station_temperature", "station_precipitation")
    temperature_batches, precipitation_batches = (
        split_out_of_order(spark, awkward_data, name) for name in table_names
    )

    def start_query():
        return start_station_weather(
            *(read_table_stream(spark, tmp_path / name, name) for name in table_names),
            tmp_path
        )

    write_to_inbox(temperature_batches[0], tmp_path / table_names[0])
    (tmp_path / table_names[1]).mkdir()
    start_query().awaitTermination()
    write_to_inbox(temperature_batches[1], tmp_path / table_names[0])
    write_to_inbox(
        precipitation_batches[0].union(precipitation_batches[1]),
        tmp_path / table_names[1],
    )
    crash_and_restart(start_query, "station_weather")
    assert_matches_sql(
        station_weather_table(spark, tmp_path).read(),
        awkward_data,
        "clean_station_weather",
    )


def test_landing_sink_ingests_text_files_while_running_and_after_crash(spark, tmp_path):
    sink = ReviewLandingSink(spark, tmp_path)
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_inbox_file(file_name, *lines):
        (tmp_path / file_name).write_text("\n".join(lines))
        (tmp_path / file_name).rename(inbox / file_name)

    # Synthetic input, with one line deliberately truncated.
    query = sink.start(
        read_text_stream(spark, inbox), StreamSettings(interval="100 milliseconds")
    )
    try:
        write_inbox_file("a.jsonl", REVIEWS[0], "", "{cut off")
        query.processAllAvailable()
    finally:
        query.stop()
    write_inbox_file("b.jsonl", REVIEWS[11], REVIEWS[0])
    crash_and_restart(
        lambda: sink.start(read_text_stream(spark, inbox)), "review_lines"
    )

    outcomes = collect_rows(sink.outcomes(), "line_no", "outcome")
    assert [outcome for _, outcome in outcomes] == [
        "stored",
        "malformed",
        "bad_date",
        "stored",
    ]
    assert collect_rows(sink.quarantine.read(), "line") == [
        (REVIEWS[11],),
        ("{cut off",),
    ]
