"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from raincheck.jobs import checking, modelling, reporting
from raincheck.plans.schema import DIM_USER
from raincheck.session import overridden
from raincheck.warehouse import layouts
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def test_report_scans_reviews_once_and_prunes_unused_columns(spark, small_data):
    plan = get_physical_plan(reporting.rating_by_precipitation(spark, small_data))
    (scan,) = [line for line in plan.splitlines() if "reviews.parquet" in line]
    assert "text" not in scan and "received_at" not in scan
    assert not re.search("Python|Window|Cartesian|NestedLoop|SortAggregate", plan)


def test_review_date_is_parsed_once(spark, small_data):
    assert (
        get_physical_plan(reporting.rating_by_precipitation(spark, small_data)).count(
            "[ T]"
        )
        == 1
    )


def test_state_and_line_limit_filters_are_pushed_down(spark, medium_data):
    plan = get_physical_plan(modelling.limit_business_lines(spark, medium_data))
    assert "EqualTo(state,NV)" in plan and "LessThanOrEqual(line_no," in plan


def test_lookup_filter_is_pushed_down(warehouse):
    layouts.write_layouts(warehouse)
    assert "EqualTo(user_key,2)" in get_physical_plan(
        layouts.read_reviews_by_key(warehouse, DIM_USER, "u1")
    )


def test_all_foreign_keys_are_checked_in_one_scan(spark, small_data):
    assert (
        get_physical_plan(checking.check_foreign_keys(spark, small_data)).count(
            "/reviews.parquet"
        )
        == 1
    )
