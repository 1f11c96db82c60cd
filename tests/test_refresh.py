"""Tests for incremental loads of dates, businesses and reviews on the tiny city dataset, and for idempotent reruns."""

from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from raincheck.operators.frames import create_local_dataframe
from raincheck.plans.weather import clean_weather
from raincheck.reports.bands import (
    equal_frequency_boundaries,
    rating_by_band_boundaries,
)
from raincheck.sources.jsonl import BUSINESS_FIELDS, REVIEW_FIELDS
from raincheck.warehouse import refresh, updates
from tests.support import (
    make_delivery_df,
    files_under,
    make_input_df,
    interrupted_at,
    collect_rows,
)
from tests.tiny_city import make_business_line, load_warehouse, make_review_line


@pytest.fixture
def later_weather(spark):
    days = [(date(2020, 3, day), 0.0, 30.0, 1.0) for day in (4, 8, 20)]
    return create_local_dataframe(
        spark,
        days,
        "date date, min_temp_c double, max_temp_c double, precipitation_mm double",
    )


@pytest.mark.parametrize("unfinished", ["fact_reviews", "quarantine/reviews"])
def test_extending_date_dimension_backfills_quarantined_reviews(
    warehouse, later_weather, unfinished
):
    initial_dates = collect_rows(warehouse.star().dim_date)
    with interrupted_at(unfinished):
        refresh.extend_date_dimension(warehouse, later_weather)
    refresh.extend_date_dimension(warehouse, later_weather)
    files_before_rerun = files_under(warehouse.location)
    assert refresh.extend_date_dimension(warehouse, later_weather) == 0
    assert files_under(warehouse.location) == files_before_rerun

    dates_df = refresh.read_dates_with_origin(warehouse)
    assert collect_rows(dates_df.filter("NOT added").drop("added")) == initial_dates
    assert collect_rows(
        dates_df.filter("added"), "date_key", "max_temp_c", "had_precipitation"
    ) == [(20200307, None, False)]
    assert collect_rows(warehouse.star().fact_reviews)[9:] == [
        (10, "r10", 20200307, 1, 4, 5.0)
    ]
    assert warehouse.quarantine("reviews").read().isEmpty()


def test_refresh_resumes_after_crash_and_is_idempotent(
    spark, warehouse, city_inputs, later_weather
):
    # Synthetic deliveries with some intentionally truncated lines.
    reviews = [
        make_review_line("new", "zoe", "b5", 2, "2020-03-08"),
        make_review_line("r11", "abe", "b1", 3, "2020-03-01"),
        "{cut",
    ]
    deliveries = refresh.Deliveries(
        make_delivery_df(spark, [make_business_line("b5"), "{cut"], BUSINESS_FIELDS),
        make_delivery_df(spark, reviews, REVIEW_FIELDS),
        later_weather,
    )

    def run_refresh():
        added_counts_df = refresh.apply_deliveries(
            warehouse, city_inputs.reviews, clean_weather(*city_inputs[:2]), deliveries
        )
        return dict(collect_rows(added_counts_df, "table_name", "rows_added"))

    with interrupted_at("fact_reviews"):
        run_refresh()
    added_counts = run_refresh()
    files_before_rerun = files_under(warehouse.location)
    assert (
        added_counts
        == run_refresh()
        == {"dim_date": 2, "dim_restaurant": 1, "dim_user": 2, "fact_reviews": 3}
    )
    assert files_under(warehouse.location) == files_before_rerun

    assert collect_rows(refresh.with_origin(warehouse, warehouse.star().fact_reviews))[
        8:
    ] == [
        (9, "r09", 20200306, 1, 3, 3.0, "initial"),
        (10, "r10", 20200307, 1, 4, 5.0, "backlog"),
        (11, "r11", 20200228, 4, 5, 1.0, "backlog"),
        (12, "new", 20200308, 4, 6, 2.0, "delivery"),
    ]
    quarantines = map(
        warehouse.quarantine, ("reviews", "review_lines", "business_lines")
    )
    reasons = [collect_rows(table.read(), "reason") for table in quarantines]
    assert reasons == [[], [("malformed",), ("repeated_id",)], [("malformed",)]]


def test_refresh_validates_only_unresolved_rows(
    spark, city_inputs, later_weather, tmp_path, as_if_large, monkeypatch
):
    # Synthetic reviews with nulls and duplicate IDs. Business b5 is selected only by the refresh.
    reviews = [
        (1, "a", "u1", "b1", 5.0, "2020-03-01"),
        (2, "a", "u2", "b1", 4.0, "2020-03-09"),
        (3, "a", "u2", "b5", 4.0, "2020-03-01"),
        (4, None, "u1", "b1", 3.0, "2020-03-01"),
        (5, None, "u1", "b5", 3.0, "2020-03-01"),
        (6, "b", None, "b5", 3.0, "2020-03-02"),
        (7, "b", "u3", "b5", 2.0, "2020-03-02"),
        (8, "b", "u3", "b5", 1.0, "2020-03-02"),
        (9, "c", "u1", None, 1.0, "2020-03-15"),
    ]
    export_df = make_input_df(
        spark, "reviews", [(*review, None, None) for review in reviews]
    )
    warehouse = load_warehouse(spark, city_inputs._replace(reviews=export_df), tmp_path)
    validation_inputs = []
    original_validate = updates.judge_reviews
    monkeypatch.setattr(
        updates,
        "judge_reviews",
        lambda star, df: validation_inputs.append(df) or original_validate(star, df),
    )
    delivery_dfs = (
        make_delivery_df(spark, [make_business_line("b5")], BUSINESS_FIELDS),
        make_delivery_df(spark, [], REVIEW_FIELDS),
        later_weather,
    )
    refresh.apply_deliveries(
        warehouse,
        export_df,
        clean_weather(*city_inputs[:2]),
        refresh.Deliveries(*delivery_dfs),
    )

    assert collect_rows(warehouse.star().fact_reviews) == [
        (1, "a", 20200301, 1, 1, 5.0),
        (2, "b", 20200302, 4, 3, 2.0),
    ]
    assert collect_rows(
        warehouse.quarantine("reviews").read(), "line_no", "reason"
    ) == [
        (2, "outside_range"),
        (3, "already_stored"),
        *((line_no, "missing_value") for line_no in (4, 5, 6)),
        (8, "repeated_id"),
    ]
    # Line 2 is not revalidated, but its date still extends the date dimension.
    assert collect_rows(warehouse.star().dim_date, "date_key")[-1] == (20200309,)
    assert collect_rows(validation_inputs[0], "line_no.place") == [
        (line_no,) for line_no in range(3, 9)
    ]


def test_equal_frequency_bands_deduplicate_boundaries(loaded_city):
    star = loaded_city.star()
    assert [equal_frequency_boundaries(star, num_bands) for num_bands in (1, 2, 6)] == [
        [],
        [15.0],
        [5.0, 15.0, 25.0, 35.0],
    ]
    assert rating_by_band_boundaries(star, [15]).collect() == [
        (1, None, 15.0, 3, 3, 4.0),
        (2, 15.0, None, 3, 3, 2.0),
    ]
    assert rating_by_band_boundaries(star, []).collect() == [(1, None, None, 6, 6, 3.0)]
