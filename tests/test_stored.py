"""Tests for StoredTable read consistency after committed, retried and interrupted writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from raincheck.errors import MissingTable
from raincheck.operators.frames import create_local_dataframe
from raincheck.sources.filesystem import Location
from raincheck.sources.stored import (
    StoredTable,
    find_compaction_start,
    quarantine_table,
)
from tests.support import files_under, interrupted_at, get_physical_plan, collect_rows


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "things", key=["id"], counter="id")


@pytest.fixture
def things(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "id bigint, name string")


def test_writes_apply_in_order(spark, table, things):
    table.append(things((9, "gone"))).replace(things((1, "a"), (2, "b"))).append(
        things((3, "c")).select("name", "id")
    )
    table.upsert(things((2, None), (4, "d"))).append(things((5, "e"))).upsert(
        things((4, "D"))
    )
    reopened = StoredTable(spark, table.location.path, key=["id"])
    assert collect_rows(reopened.read()) == [
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, "D"),
        (5, "e"),
    ]
    assert reopened.highest() == 5


def test_non_key_filter_is_pushed_down_without_returning_superseded_rows(table, things):
    table.replace(things((1, "a"), (2, "a"))).upsert(things((1, "b"), (3, "a"))).append(
        things((4, "a"))
    )
    filtered_df = table.upsert(things((3, "c"))).read().filter("name = 'a'")
    assert "EqualTo(name,a)" in get_physical_plan(
        filtered_df
    ) and "Aggregate" not in get_physical_plan(filtered_df)
    assert collect_rows(filtered_df) == [(2, "a"), (4, "a")]


def test_tagged_writes_are_idempotent(table, things):
    table.append(things((1, "a")), "first").append(things((1, "a")), "first").compact()
    assert collect_rows(table.append(things((1, "a")), "first").read()) == [(1, "a")]


def test_interrupted_write_is_invisible_and_can_be_retried(table, things):
    with interrupted_at("things"):
        table.replace(things((1, "a")))
    assert not table.exists()
    table.replace(things((1, "a")))
    with interrupted_at("things"):
        table.replace(things((2, "b")), "second")
    assert collect_rows(table.read()) == [(1, "a")] and table.highest() == 1
    assert collect_rows(table.replace(things((2, "b")), "second").read()) == [(2, "b")]


def test_drop_resets_table_state_without_deleting_files(table, things, tmp_path):
    table.drop()
    snapshot_df = table.replace(things((1, "a")), "first").read()
    files_before_drop = files_under(tmp_path)
    table.drop()
    with pytest.raises(MissingTable, match="things"):
        table.read()
    assert not table.holds("first") and table.highest() == 0
    assert files_before_drop.items() <= files_under(tmp_path).items()
    assert collect_rows(snapshot_df) == [(1, "a")]


def test_schema_mismatch_is_rejected(spark, table, things):
    table.replace(things())
    with pytest.raises(ValueError, match="things"):
        table.append(create_local_dataframe(spark, [(1, 2)], "id bigint, name int"))


def test_accumulated_upserts_are_compacted_and_obsolete_files_can_be_deleted(
    table, things
):
    for i in range(17):
        table.upsert(things((i % 2, str(i))), f"batch-{i}")
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 1
    assert len(table.retired()) == 17 + 1
    for directory in table.retired():
        shutil.rmtree(directory)
    assert collect_rows(table.read()) == [(0, "16"), (1, "15")] and table.holds(
        "batch-0"
    )


def test_small_writes_are_compacted_without_rewriting_large_load(
    spark, table, things, monkeypatch
):
    base_files = set(
        table.replace(things(*((i, "old") for i in range(100)))).read().inputFiles()
    )
    for i in range(9):
        (
            table.upsert(things((i, "new")))
            if i == 3
            else table.append(things((100 + i, "new")))
        )
    assert base_files < set(table.read().inputFiles())
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3
    assert collect_rows(table.read().filter("name = 'new'"), "id") == list(
        zip([3, 100, 101, 102, 104, 105, 106, 107, 108])
    )
    assert (
        base_files.isdisjoint(table.read_after(106).inputFiles())
        and table.read_after(106).count() == 2
    )

    opened_files = []
    original_read_text = Location.read_text
    monkeypatch.setattr(
        Location,
        "read_text",
        lambda location: opened_files.append(location) or original_read_text(location),
    )
    assert StoredTable(spark, table.location.path, key=["id"]).read().count() == 108
    assert len(opened_files) == 1


def test_compaction_bounds_directory_count_and_write_amplification():
    active_parts = [SimpleNamespace(rows=10**9, tier=0)]
    max_active_parts = 0
    rows_rewritten = 0
    for _ in range(10_000):
        active_parts.append(SimpleNamespace(rows=1, tier=0))
        while (start := find_compaction_start(active_parts)) is not None:
            active_parts[start:] = [
                SimpleNamespace(
                    rows=sum(part.rows for part in active_parts[start:]),
                    tier=active_parts[-1].tier + 1,
                )
            ]
            rows_rewritten += active_parts[-1].rows
        max_active_parts = max(max_active_parts, len(active_parts))
    assert max_active_parts <= 30 and rows_rewritten <= 4 * 10_000


def test_empty_batch_records_tag_without_adding_input_files(table, things):
    files = table.replace(things((1, "a"))).read().inputFiles()
    generation = table.generation()
    table.append(things(), "nothing").upsert(things())
    assert table.holds("nothing") and (
        table.read().inputFiles(),
        table.generation(),
    ) == (files, generation)


def test_quarantine_is_partitioned_by_reason(spark, tmp_path):
    table = quarantine_table(spark, tmp_path, "lines")
    schema = "reason string, line_no bigint"
    assert (
        collect_rows(table.append(create_local_dataframe(spark, [], schema)).read())
        == []
    )
    table.append(create_local_dataframe(spark, [("late", 1)], schema)).append(
        create_local_dataframe(spark, [("odd", 2)], schema)
    )
    assert collect_rows(table.read()) == [("late", 1), ("odd", 2)]
    assert sorted(path.name for path in tmp_path.rglob("reason=*")) == [
        "reason=late",
        "reason=odd",
    ]
