"""Tests for the general-purpose operators against plain Spark or Python equivalents."""

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from raincheck.operators.checkpoints import new_checkpoint_path, observing, snapshot
from raincheck.operators.components import connected_components
from raincheck.operators.dedupe import first_per_key, last_per_key
from raincheck.operators.frames import fingerprint, create_local_dataframe
from raincheck.operators.joins import lookup_join
from raincheck.operators.ordering import (
    take_first_lines,
    repartition_by_line_range,
    number_range_partitions,
    number_rows,
    top_per_group,
)
from raincheck.session import get_broadcast_threshold, run_concurrently, overridden
from tests.support import get_physical_plan, collect_rows


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows have key 0, some have a null key, and the rest span 1000 keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 1000)
    return spark.range(num_rows).select(col("id").alias("line_no"), key.alias("key"))


def labels(spark):
    return spark.range(0, 1000, 2).select(
        col("id").alias("key"), F.hex("id").alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    skewed_df = make_skewed_df(spark, 6000)
    lookup_df = labels(spark)
    assert collect_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_rows(skewed_df.join(lookup_df, "key", how))


def test_salted_lookup_matches_hot_key_across_integer_types(spark, as_if_large):
    skewed_df = make_skewed_df(spark, 6000)
    lookup_df = labels(spark).withColumn("key", col("key").cast("int"))
    assert (
        lookup_join(skewed_df, lookup_df, ["key"]).count()
        == skewed_df.join(lookup_df, "key").count()
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, as_if_large):
    with overridden(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup_join(
            make_skewed_df(spark, 200_000), labels(spark), ["key"], "left"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 3 * 200_000 / 32


@pytest.mark.parametrize(
    "limit, strategy", [("1m", "BroadcastHashJoin [key"), ("1k", "SortMergeJoin [key")]
)
def test_lookup_broadcasts_only_below_threshold(spark, limit, strategy):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert strategy in get_physical_plan(
            lookup_join(make_skewed_df(spark, 100), labels(spark), ["key"])
        )


@pytest.mark.parametrize(
    "setting, size", [("-1", -1), ("300b", 300), ("10MB", 10 << 20), ("1g", 1 << 30)]
)
def test_broadcast_threshold_parses_size_strings(spark, setting, size):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == size


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = create_local_dataframe(
        spark,
        [(2, "a", "x"), (1, "a", None), (3, "b", "y")],
        "line_no bigint, key string, v string",
    )
    assert collect_rows(first_per_key(df, ["key"])) == [(1, "a", None), (3, "b", "y")]
    assert collect_rows(last_per_key(df, ["key"])) == [(2, "a", "x"), (3, "b", "y")]


@pytest.fixture(scope="module")
def scattered_lines():
    """Return sorted line numbers with dense runs, wide gaps, and the minimum and maximum bigint values."""
    rng = random.Random(1)
    return sorted(
        {
            -(2**63),
            2**63 - 1,
            *range(500),
            *(rng.randrange(10 ** rng.randint(3, 18)) for _ in range(2000)),
        }
    )


def test_row_numbers_are_consecutive_across_partitions(
    spark, as_if_large, scattered_lines
):
    df = create_local_dataframe(
        spark, zip(scattered_lines), "line_no bigint"
    ).repartition(7)
    numbered_df = number_rows(df, ["line_no"], "key", after=10)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_rows(numbered_df, "key", "line_no") == list(
        enumerate(scattered_lines, 11)
    )


@pytest.mark.parametrize("count", [None, 0, 1, 300, 1500, 10_000])
def test_take_first_lines(spark, scattered_lines, count):
    df = create_local_dataframe(spark, zip(scattered_lines), "line_no bigint")
    assert collect_rows(take_first_lines(df, count)) == list(
        zip(scattered_lines[:count])
    )


@pytest.mark.parametrize("count", [2, 1200])
def test_top_per_group(spark, count):
    df = spark.range(3000).withColumn("group", col("id") % 2)
    expected = [(row_id, row_id % 2, row_id // 2 + 1) for row_id in range(2 * count)]
    assert collect_rows(top_per_group(df, ["group"], ["id"], count)) == expected


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(99)]
    star = [(100, node) for node in range(101, 200)]
    cycle = [(200, 201), (201, 202), (202, 200), (201, 200), (202, 202)]
    assignments = collect_rows(
        connected_components(
            create_local_dataframe(spark, chain + star + cycle, "a int, b int")
        )
    )
    assert all(node // 100 == component // 100 for node, component in assignments)
    assert sorted(Counter(component for _, component in assignments).values()) == [
        3,
        100,
        100,
    ]


def test_fingerprint_depends_only_on_content(spark):
    df = make_skewed_df(spark, 100)
    assert fingerprint(df) == fingerprint(df.repartition(5))
    assert fingerprint(df) != fingerprint(df.replace(7, 8, "key"))


def test_checkpoints_use_configured_directory(spark, tmp_path):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert new_checkpoint_path(spark, "test").startswith(str(tmp_path))
            assert all(
                str(tmp_path) in path for path in snapshot(spark.range(3)).inputFiles()
            )


def test_aggregates_are_recomputed_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(
        "raincheck.operators.checkpoints._OBSERVATION_WAIT_SECONDS", 0.1
    )
    monkeypatch.setattr(
        "pyspark.sql.Observation.get", property(lambda _: time.sleep(60))
    )
    assert observing(snapshot, spark.range(4), total=F.sum("id"))[1] == {"total": 6}


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_line_range_partitions_are_balanced_and_numbered_in_order(spark):
    lines_df = spark.range(-500, 500).select(
        (col("id") ** 5).cast("bigint").alias("line_no"), "id"
    )
    numbered_df, _ = number_range_partitions(
        repartition_by_line_range(lines_df.repartition(3), lines_df, 10**9),
        ["line_no"],
        "key",
    )
    assert collect_rows(numbered_df, "id", "key") == [
        (row_id, row_id + 501) for row_id in range(-500, 500)
    ]
    partition_sizes = collect_rows(
        numbered_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == 4 and max(partition_sizes) < (350,)
