"""Tests for layouts (sorted copies of the fact table) and the lookups that use them."""

from datetime import date

import pyarrow.parquet as pq
from raincheck.plans.schema import DIM_RESTAURANT, DIM_USER, FACT_REVIEWS
from raincheck.sources.jsonl import REVIEW_FIELDS
from raincheck.warehouse import layouts, updates
from tests.support import make_delivery_df, files_under, collect_rows
from tests.tiny_city import make_review_line


def test_lookups_use_current_layout_and_never_return_stale_data(spark, warehouse):
    layouts.write_layouts(warehouse)
    user_reviews_df = layouts.read_reviews_by_key(warehouse, DIM_USER, "u1")
    assert collect_rows(user_reviews_df, "review_id", "business_id") == [
        ("r02", "b1"),
        ("r03", "b2"),
        ("r07", "b2"),
    ]
    assert any("/layouts/user_key/" in path for path in user_reviews_df.inputFiles())
    assert collect_rows(
        layouts.read_reviews_between(warehouse, date(2020, 2, 29), date(2020, 3, 1))
    ) == [
        ("r03", date(2020, 2, 29), "b2", "u1", 3.0),
        ("r04", date(2020, 3, 1), "b2", "u3", 2.0),
    ]
    assert layouts.read_reviews_by_key(warehouse, DIM_RESTAURANT, "unknown").isEmpty()

    updates.append_reviews(
        warehouse,
        make_delivery_df(
            spark, [make_review_line("new", "u1", "b3", 1, "2020-03-01")], REVIEW_FIELDS
        ),
    )
    layout_files = files_under(f"{warehouse.location}/layouts")
    layouts.ensure_layouts(warehouse)
    assert files_under(f"{warehouse.location}/layouts") == layout_files
    restaurant_reviews_df = layouts.read_reviews_by_key(warehouse, DIM_RESTAURANT, "b3")
    assert collect_rows(restaurant_reviews_df, "review_id") == [("new",)]
    (fact_file,) = [
        path for path in restaurant_reviews_df.inputFiles() if "/fact_reviews/" in path
    ]
    assert ".append-" in fact_file
    layouts.write_layouts(warehouse)
    assert layouts.layout(warehouse, DIM_USER).read().count() == 10

    fact_table = warehouse[FACT_REVIEWS]
    fact_table.upsert(
        fact_table.read().filter("review_id = 'new'").replace(1.0, 5.0, "rating")
    )
    assert collect_rows(
        layouts.read_reviews_by_key(warehouse, DIM_RESTAURANT, "b3"), "rating"
    ) == [(5.0,)]
