"""Incremental loads are idempotent and recover from crashes without data loss."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from raincheck.operators.frames import create_local_dataframe
from raincheck.plans.reviews import clean_reviews
from raincheck.plans.schema import DIM_DATE, DIM_RESTAURANT, DIM_USER
from raincheck.plans.weather import clean_weather
from raincheck.quality.constraints import find_constraint_violations
from raincheck.sources.jsonl import BUSINESS_FIELDS, REVIEW_FIELDS
from raincheck.sources.stored import quarantine_table
from raincheck.warehouse import merges, updates
from tests.support import (
    make_delivery_df,
    files_under,
    make_input_df,
    interrupted_at,
    collect_rows,
)
from tests.tiny_city import BUSINESSES, make_business_line, make_review_line

# Synthetic batch: three new reviews, followed by one line per rejection reason.
LATER_REVIEWS = [
    make_review_line("n2", "zoe", "b3", 1, "2020-03-01"),
    make_review_line("n1", "abe", "b1", 2, "2020-03-02"),
    make_review_line("n3", "u4", "b1", 3, "2020-03-02"),
    make_review_line("n1", "nobody", "b1", 4, "2020-03-02"),
    make_review_line("r01", "nobody", "b1", 4, "2020-03-02"),
    make_review_line("n4", "nobody", "b5", 4, "2020-03-02"),
    make_review_line("n5", "nobody", "b1", 4, "2021-03-02"),
    make_review_line("n6", "nobody", "b1", 4, "soon"),
    make_review_line("n7", "nobody", "b1", None, "2020-03-02"),
    "{cut off",
]


@pytest.mark.parametrize("unfinished", ["dim_user", "fact_reviews"])
def test_append_reviews_recovers_from_crash_and_is_idempotent(
    spark, warehouse, unfinished
):
    batch_df = make_delivery_df(spark, LATER_REVIEWS, REVIEW_FIELDS)
    rows_before = collect_rows(warehouse.star().fact_reviews)
    with interrupted_at(unfinished):
        updates.append_reviews(warehouse, batch_df)
    assert updates.append_reviews(warehouse, batch_df) == 3
    files_before_replay = files_under(warehouse.location)
    assert updates.append_reviews(warehouse, batch_df) == 0
    assert files_under(warehouse.location) == files_before_replay

    star = warehouse.star()
    new_rows = [
        (10, "n2", 20200301, 3, 5, 1.0),
        (11, "n1", 20200302, 1, 6, 2.0),
        (12, "n3", 20200302, 1, 4, 3.0),
    ]
    assert collect_rows(star.fact_reviews) == rows_before + new_rows
    assert collect_rows(star.dim_user)[4:] == [(5, "zoe", "N/A"), (6, "abe", "N/A")]
    assert find_constraint_violations(star) == []
    reasons = "repeated_id already_stored unknown_restaurant outside_range bad_date missing_value malformed".split()
    assert collect_rows(
        warehouse.quarantine("review_lines").read(), "line_no", "reason"
    ) == list(enumerate(reasons, 4))


def test_restaurant_upsert_preserves_surrogate_keys(spark, warehouse):
    lines = [
        make_business_line("new"),
        make_business_line("b1", name="Old"),
        make_business_line("b1"),
        make_business_line("b2", "Plumbing"),
        BUSINESSES[2],
    ]
    batch_df = make_delivery_df(spark, lines, BUSINESS_FIELDS)
    table = warehouse[DIM_RESTAURANT]
    rows_before = collect_rows(table.read())
    with interrupted_at("dim_restaurant"):
        updates.upsert_restaurants(warehouse, batch_df)
    assert collect_rows(table.read()) == rows_before

    changes_df = updates.upsert_restaurants(warehouse, batch_df)
    assert collect_rows(changes_df, "business_id", "change") == [
        ("b1", "updated"),
        ("new", "inserted"),
    ]
    assert updates.upsert_restaurants(warehouse, batch_df).isEmpty()
    expected = [(1, "b1", None), (2, "b2", "Two"), (3, "b3", "Three"), (4, "new", None)]
    assert (
        collect_rows(table.read(), "restaurant_key", "business_id", "name") == expected
    )


def test_restate_weather_updates_only_changed_days(spark, warehouse, city_inputs):
    corrected_df = city_inputs.precipitation.union(
        make_input_df(spark, "daily_precipitation", [(99, "20200227", "1")])
    )
    weather_df = clean_weather(city_inputs.temperature, corrected_df, latest=True)
    fact_files_before = files_under(f"{warehouse.location}/fact_reviews")
    changes_df = updates.restate_weather(warehouse, weather_df)
    assert collect_rows(changes_df) == [
        (20200227, -1.1, -1.1, 4.4, 4.4, 0.0, 25.4, True, 1)
    ]
    assert updates.restate_weather(warehouse, weather_df).isEmpty()
    days = collect_rows(warehouse[DIM_DATE].read(), "date_key", "had_precipitation")
    assert len(days) == 9 and days[0] == (20200227, True)
    assert files_under(f"{warehouse.location}/fact_reviews") == fact_files_before


def test_merge_user_names_is_idempotent(spark, warehouse):
    user_rows = [("u1", " Bo "), ("u1", "al"), ("u2", " "), ("stranger", "Cy")]
    names_df = updates.extract_user_names(
        create_local_dataframe(spark, user_rows, "user_id string, name string")
    )
    assert updates.merge_user_names(warehouse, names_df).count() == 1
    assert updates.merge_user_names(warehouse, names_df).isEmpty()
    assert collect_rows(warehouse[DIM_USER].read(), "user_key", "name") == [
        (1, "N/A"),
        (2, "Bo"),
        (3, "N/A"),
        (4, "N/A"),
    ]


def make_cleaned_reviews(spark, *reviews):
    rows = [
        (line_no, review_id, "u", "b", stars, day, None, None)
        for line_no, (review_id, stars, day) in enumerate(reviews)
    ]
    return clean_reviews(make_input_df(spark, "reviews", rows))


def test_merge_review_edits_is_idempotent(spark, tmp_path):
    table = merges.review_table(spark, tmp_path)
    quarantine = quarantine_table(spark, tmp_path, "edits")
    table.replace(
        make_cleaned_reviews(spark, ("a", 1.0, "2020-01-01"), ("b", 2.0, "2020-01-01"))
    )
    lines = [
        make_review_line("a", "u", "b", 5, "2021-05-05"),
        make_review_line("b", "u", "b", 5, "never"),
        make_review_line("c", "u", "b", 3, "2020-01-02"),
    ]
    batch_df = make_delivery_df(spark, lines, REVIEW_FIELDS)
    with interrupted_at("reviews"):
        merges.merge_review_edits(table, batch_df, quarantine)
    assert collect_rows(table.read(), "review_id", "rating") == [("a", 1.0), ("b", 2.0)]

    assert merges.merge_review_edits(table, batch_df, quarantine).count() == 2
    assert merges.merge_review_edits(table, batch_df, quarantine).isEmpty()
    expected = [
        ("a", 5.0, date(2021, 5, 5)),
        ("b", 2.0, date(2020, 1, 1)),
        ("c", 3.0, date(2020, 1, 2)),
    ]
    assert collect_rows(table.read(), "review_id", "rating", "date") == expected
    assert collect_rows(quarantine.read(), "line", "reason") == [(lines[1], "bad_date")]


def test_station_readings_are_merged_field_by_field(spark, tmp_path):
    temperature_df = make_input_df(
        spark, "station_temperature", [(1, "s", "20200101", "32", "50")]
    )
    table = merges.station_weather_table(spark, tmp_path)
    table.replace(
        clean_weather(temperature_df, make_input_df(spark, "station_precipitation", []))
    )
    rows = [
        (1, "20200101", None, "59", "1"),
        (2, "20200101", "M", "68", None),
        (3, "20200102", None, None, "T"),
    ]
    readings_df = create_local_dataframe(
        spark,
        rows,
        "line_no bigint, date string, min string, max string, precipitation string",
    )
    readings_df = readings_df.withColumn("station_id", lit("s"))
    assert merges.merge_station_readings(table, readings_df).count() == 1
    assert merges.merge_station_readings(table, readings_df).isEmpty()
    assert collect_rows(table.read()) == [("s", date(2020, 1, 1), 0.0, 20.0, 25.4)]


def test_merge_monthly_ratings_is_idempotent_per_load_id(spark, tmp_path):
    table = merges.monthly_rating_table(spark, tmp_path)
    initial_df = make_cleaned_reviews(spark, ("a", 1.0, "2020-01-31"))
    late_df = make_cleaned_reviews(spark, ("b", 4.0, "2020-01-02"))
    merges.merge_monthly_ratings(table, initial_df, "2020")
    with interrupted_at("monthly_ratings"):
        merges.merge_monthly_ratings(table, late_df, "2021")
    for reviews_df, load_id in (
        (initial_df, "2020"),
        (late_df, "2021"),
        (late_df, "2021"),
    ):
        merges.merge_monthly_ratings(table, reviews_df, load_id)
    assert collect_rows(merges.monthly_ratings(table)) == [
        ("b", date(2020, 1, 1), 2, 2.5, 1.0, 4.0, 2)
    ]
