"""Tests for the full load and the three standard reports on the tiny city dataset."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from raincheck.errors import (
    EmptyLoad,
    LoadRejected,
    MalformedInput,
    MissingInput,
    MissingTable,
)
from raincheck.operators import ordering
from raincheck.plans.businesses import select_businesses
from raincheck.plans.reviews import REVIEW_COLUMNS
from raincheck.plans.schema import DIM_USER, DIMENSIONS, FACT_REVIEWS, TABLES
from raincheck.plans.selection import Selection
from raincheck.plans.star import compute_date_overlap, stage_inputs
from raincheck.quality.constraints import find_constraint_violations
from raincheck.quality.deliveries import selection_for_export
from raincheck.warehouse.load import WarehouseLoader
from raincheck.warehouse.store import Warehouse
from tests.support import (
    executed_plans,
    files_under,
    make_input_df,
    interrupted_at,
    collect_rows,
    find_plan_steps,
)


def collect_warehouse_rows(warehouse):
    return [collect_rows(table) for table in warehouse.star()]


def sent_twice(rows):
    return rows.union(rows.withColumn("line_no", col("line_no") + 100))


@pytest.fixture
def odd_inputs(spark, city_inputs):
    # Synthetic reviews with null IDs, stars and dates, and a review ID duplicated across restaurants.
    reviews = [
        (1, "a", "u1", "b2", 5.0, "2020-03-01"),
        (2, "a", "u2", "b1", 4.0, "2020-02-29"),
        (3, None, "u1", "b1", 3.0, "2020-03-01"),
        (4, "b", None, "b1", 3.0, "2020-03-01"),
        (5, "c", "u1", None, 3.0, "2020-02-27"),
        (6, "d", "u1", "b1", None, "2020-03-01"),
        (7, "e", "u1", "b1", 3.0, None),
        (8, "b", "u3", "b3", 2.0, "2020-03-02"),
        (9, "f", "u1", "b1", 1.0, "9999-12-31"),
    ]
    reviews_df = make_input_df(
        spark, "reviews", [(*review, None, None) for review in reviews]
    )
    return city_inputs._replace(
        businesses=sent_twice(city_inputs.businesses), reviews=reviews_df
    )


def test_date_dimension(loaded_city):
    columns = (
        "date_key",
        "day_name",
        "is_weekend",
        "max_temp_c",
        "min_temp_c",
        "precipitation_mm",
        "had_precipitation",
    )
    assert collect_rows(loaded_city.star().dim_date, *columns) == [
        (20200227, "Thursday", False, 4.4, -1.1, 0.0, False),
        (20200228, "Friday", False, 5.0, 0.0, 0.0, False),
        (20200229, "Saturday", True, 15.0, 7.2, 69.8, True),
        (20200301, "Sunday", True, 25.0, 15.6, 0.0, False),
        (20200302, "Monday", False, 35.0, 21.1, 0.0, False),
        (20200303, "Tuesday", False, None, None, 108.0, True),
        (20200304, "Wednesday", False, None, None, 0.0, False),
        (20200305, "Thursday", False, None, None, 0.3, True),
        (20200306, "Friday", False, 5.0, 0.6, 0.0, False),
    ]


def test_surrogate_keys_follow_source_order(loaded_city):
    star = loaded_city.star()
    assert collect_rows(
        star.dim_restaurant,
        "restaurant_key",
        "business_id",
        "categories",
        "city",
        "postal_code",
    ) == [
        (1, "b1", "Restaurants, Pizza", "Reno", "89501"),
        (2, "b2", "Seafood Markets", "\t rENO ", "08950"),
        (3, "b3", "Food, Coffee & Tea", "Reno", ""),
    ]
    assert collect_rows(star.dim_user) == [
        (1, "u2", "N/A"),
        (2, "u1", "N/A"),
        (3, "u3", "N/A"),
        (4, "u4", "N/A"),
    ]
    assert collect_rows(star.fact_reviews, "review_fact_key", "review_id") == [
        (key, f"r0{key}") for key in range(1, 10)
    ]
    assert [dict(table.dtypes) for table in star] == [spec.columns for spec in TABLES]


def test_stage_counts_are_recorded(loaded_city):
    counts = collect_rows(
        loaded_city.side_table("stage_counts").read(), "position", "row_count"
    )
    assert [count for _, count in counts] == [8, 8, 7, 5, 3, 12, 10, 9, 9, 3, 4, 9]


def test_mistyped_year_extends_weather_range_but_not_overlap(spark, city_inputs):
    mistyped_df = city_inputs.temperature.union(
        make_input_df(spark, "daily_temperature", [(99, "02020301", "1", "2")])
    )
    overlap_df = compute_date_overlap(
        stage_inputs(city_inputs._replace(temperature=mistyped_df))
    )
    assert collect_rows(overlap_df, "weather_start", "start_date") == [
        (date(202, 3, 1), date(2020, 2, 27))
    ]


def test_staging_applies_city_filter_and_line_limit(city_inputs):
    assert collect_rows(
        stage_inputs(city_inputs, Selection(city=" SPARKS")).reviews, "review_id"
    ) == [("r11",)]
    staged = stage_inputs(city_inputs, Selection(line_limit=3, chunk_size=2))
    assert collect_rows(staged.reviews, "review_id") == [
        ("r01",),
        ("r02",),
        ("r03",),
        ("r04",),
    ]


def test_duplicates_are_quarantined_without_changing_star_schema(
    spark, city_inputs, loaded_city, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    WarehouseLoader(warehouse, city_inputs._make(map(sent_twice, city_inputs))).run()
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(loaded_city)
    reason_counts = {
        name: dict(
            warehouse.quarantine(name).read().groupBy("reason").count().collect()
        )
        for name in ("weather", "businesses", "reviews")
    }
    assert reason_counts == {
        "weather": {"repeated_day": 14},
        "businesses": {"repeated_id": 3},
        "reviews": {"repeated_id": 9, "outside_range": 2},
    }


def test_large_load_with_invalid_rows_limits_scan_count(
    spark, odd_inputs, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(ordering, "_MIN_RANGE_ROWS", 2)
    warehouse = Warehouse(spark, tmp_path)
    loader = WarehouseLoader(warehouse, odd_inputs)
    staged_reviews_dir = Path(loader.staged.reviews.inputFiles()[0]).parents[1].name
    with executed_plans(spark) as plans:
        loader.run()

    assert collect_rows(warehouse.star().fact_reviews) == [
        (1, "a", 20200301, 2, 1, 5.0),
        (2, "b", 20200302, 3, 3, 2.0),
    ]
    counts = collect_rows(
        warehouse.side_table("stage_counts").read(), "position", "row_count"
    )
    assert [count for _, count in counts] == [8, 16, 14, 10, 6, 9, 7, 6, 7, 3, 3, 2]
    quarantined_df = warehouse.quarantine("reviews").read()
    assert quarantined_df.columns == [*REVIEW_COLUMNS, "reason"]
    incomplete = [(line_no, "missing_value") for line_no in (3, 4, 6)]
    assert collect_rows(quarantined_df, "line_no", "reason") == [
        (2, "repeated_id"),
        *incomplete,
        (9, "outside_range"),
    ]

    # The staged reviews are scanned for range boundaries, users, skewed user keys, facts and the quarantine.
    assert len(find_plan_steps(plans, f"FileScan .*{staged_reviews_dir}")) == 5
    assert not find_plan_steps(plans, r"Join.* \[business_id#")


@pytest.mark.parametrize(
    "source", ["temperature", "precipitation", "businesses", "reviews"]
)
def test_missing_file_error_includes_filename(spark, city_files, tmp_path, source):
    with pytest.raises(MissingInput, match="absent"):
        replace(city_files, **{source: str(tmp_path / "absent")}).read(spark)


def test_truncated_file_error_includes_filename(spark, city_files):
    reviews_path = Path(city_files.reviews)
    reviews_path.write_text(reviews_path.read_text()[:-10])
    with pytest.raises(MalformedInput, match="reviews.jsonl"):
        city_files.read(spark)


@pytest.mark.parametrize(
    "source, column, value, empty_stage",
    [
        ("businesses", "state", None, "in_state"),
        ("reviews", "date", "2021-01-01", "reviews_in_range"),
    ],
)
def test_empty_stage_fails_before_any_write(
    spark, city_inputs, tmp_path, source, column, value, empty_stage
):
    modified_df = getattr(city_inputs, source).withColumn(
        column, lit(value).cast("string")
    )
    with pytest.raises(EmptyLoad, match=empty_stage):
        WarehouseLoader(
            Warehouse(spark, tmp_path), city_inputs._replace(**{source: modified_df})
        ).run()
    assert not files_under(tmp_path)


def test_export_requires_state_and_city_but_not_categories(city_inputs):
    def nullify_column(name):
        return city_inputs.businesses.withColumn(name, lit(None).cast("string"))

    for name in ("state", "city"):
        with pytest.raises(MalformedInput, match=name):
            selection_for_export(nullify_column(name), Selection())
    assert selection_for_export(city_inputs.businesses, Selection()) == Selection()
    selected_df = select_businesses(
        nullify_column("categories"),
        selection_for_export(nullify_column("categories"), Selection()),
    )
    assert collect_rows(selected_df, "business_id") == [
        ("b1",),
        ("b2",),
        ("b3",),
        ("b6",),
        ("b7",),
    ]


@pytest.mark.parametrize(
    "unfinished", [DIM_USER, FACT_REVIEWS], ids=lambda table: table.name
)
def test_load_resumes_after_crash_and_is_idempotent(
    spark, city_inputs, loaded_city, tmp_path, unfinished
):
    with interrupted_at(unfinished.name):
        WarehouseLoader(Warehouse(spark, tmp_path), city_inputs).run()
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(MissingTable, match="fact_reviews"):
        warehouse.star()
    completed_dirs = [
        tmp_path / spec.name for spec in DIMENSIONS if spec is not unfinished
    ]
    completed_files = list(map(files_under, completed_dirs))

    WarehouseLoader(warehouse, city_inputs).run()
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(loaded_city)
    assert list(map(files_under, completed_dirs)) == completed_files
    files_before_rerun = files_under(tmp_path)
    WarehouseLoader(warehouse, city_inputs).run()
    assert files_under(tmp_path) == files_before_rerun


def test_restart_after_dimensions_does_not_rebuild_facts(spark, odd_inputs, tmp_path):
    assert (
        next(WarehouseLoader(Warehouse(spark, tmp_path), odd_inputs).steps())
        == "dimensions"
    )
    warehouse = Warehouse(spark, tmp_path)
    assert not warehouse[FACT_REVIEWS].exists()
    with pytest.raises(LoadRejected, match="reset"):
        WarehouseLoader(
            warehouse,
            odd_inputs._replace(reviews=odd_inputs.reviews.filter("line_no > 1")),
        ).run()
    with executed_plans(spark) as plans:
        WarehouseLoader(warehouse, odd_inputs).run()

    assert collect_rows(warehouse.star().fact_reviews) == [
        (1, "a", 20200301, 2, 1, 5.0),
        (2, "b", 20200302, 3, 3, 2.0),
    ]
    # One query fingerprints the inputs and the other copies the pending facts.
    assert len(plans) == 2
    assert "pending_facts" in plans[1] and not find_plan_steps(
        plans[1:], "Join|Exchange"
    )
    assert (
        not warehouse.pending_facts().exists()
        and len(warehouse.pending_facts().retired()) == 1
    )


@pytest.mark.parametrize("unfinished", ["pending_facts", "quarantine/reviews"])
def test_restart_recovers_from_interrupted_side_table_write(
    spark, city_inputs, loaded_city, tmp_path, unfinished
):
    with interrupted_at(unfinished):
        WarehouseLoader(Warehouse(spark, tmp_path), city_inputs).run()
    warehouse = Warehouse(spark, tmp_path)
    WarehouseLoader(warehouse, city_inputs).run()
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(loaded_city)
    assert collect_rows(warehouse.quarantine("reviews").read(), "review_id") == [
        ("r10",)
    ]


def test_loading_different_inputs_requires_reset(warehouse, city_inputs):
    loader = WarehouseLoader(
        warehouse, city_inputs, Selection(category_pattern="pizza")
    )
    with pytest.raises(LoadRejected, match="reset"):
        loader.run()
    warehouse.reset()
    loader.run()
    assert collect_rows(warehouse.star().dim_restaurant, "business_id") == [("b1",)]


def test_load_tag_changes_when_value_moves_between_columns(
    spark, warehouse, city_inputs
):
    def get_load_tag(min_temp, max_temp):
        temperature_df = make_input_df(
            spark, "daily_temperature", [(1, "20200301", min_temp, max_temp)]
        )
        return WarehouseLoader(
            warehouse, city_inputs._replace(temperature=temperature_df)
        ).tag

    assert get_load_tag(None, "50") != get_load_tag("50", None)


def test_all_constraint_violations_are_reported(loaded_city):
    star = loaded_city.star()
    assert find_constraint_violations(star) == []
    invalid_star = star._replace(
        dim_user=star.dim_user.union(star.dim_user),
        dim_restaurant=star.dim_restaurant.filter("restaurant_key > 1"),
        fact_reviews=star.fact_reviews.replace(5.0, None, "rating"),
    )
    assert sorted(find_constraint_violations(invalid_star)) == [
        "5 facts refer to a missing dim_restaurant.restaurant_key",
        "dim_user.user_id has 4 repeated values",
        "dim_user.user_key has 4 repeated values",
        "fact_reviews.rating is null in 2 rows",
    ]


def test_single_scan_finds_orphaned_facts_for_all_dimensions(spark, loaded_city):
    star = loaded_city.star()
    invalid_keys = {
        "date_key": lit(1),
        "restaurant_key": lit(4),
        "user_key": when(col("rating") < 5, 9),
    }
    with executed_plans(spark) as plans:
        violations = find_constraint_violations(
            star._replace(
                fact_reviews=star.fact_reviews.withColumns(invalid_keys).checkpoint()
            )
        )
    assert sorted(violations) == [
        "7 facts refer to a missing dim_user.user_key",
        "9 facts refer to a missing dim_date.date_key",
        "9 facts refer to a missing dim_restaurant.restaurant_key",
        "fact_reviews.user_key is null in 2 rows",
    ]
    # One scan each for the null, primary key, natural key and foreign key checks.
    assert len(find_plan_steps(plans, "Scan ExistingRDD")) == 4
