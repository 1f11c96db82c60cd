"""Tests for the conjugate gradient solver against a dense linear algebra reference."""

import re

import numpy as np
import pytest

from raincheck.operators.checkpoints import observing
from raincheck.operators.frames import create_local_dataframe
from raincheck.operators.solver import solve_ridge_system
from raincheck.session import overridden
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.mark.parametrize(
    "limit, broadcast", [("10k", set()), ("100k", {"item"}), ("10m", {"item", "group"})]
)
def test_vector_is_broadcast_only_if_total_size_across_iterations_fits_threshold(
    spark, monkeypatch, limit, broadcast
):
    plans = []

    def record_plan(materialize, df, **aggregates):
        plans.append(get_physical_plan(df))
        return observing(materialize, df, **aggregates)

    monkeypatch.setattr("raincheck.operators.solver.observing", record_plan)
    # A single copy of either vector (200 groups or 3 items) fits within all three broadcast thresholds.
    weights = np.random.default_rng(0).random((200, 3))
    target = [1.0, -2.0, 3.0]
    entries = [
        (group, item, float(weight), 0.5)
        for (group, item), weight in np.ndenumerate(weights)
    ]
    entries_df = create_local_dataframe(
        spark, entries, "group bigint, item bigint, weight double, scale double"
    )
    targets_df = create_local_dataframe(
        spark, enumerate(target), "item bigint, target double"
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        solution = collect_rows(solve_ridge_system(entries_df, targets_df, penalty=5.0))

    assert_same_rows(
        solution,
        enumerate(np.linalg.solve(5 * np.eye(3) + 0.5 * weights.T @ weights, target)),
    )
    assert len(plans) > 1
    for plan in plans:
        assert set(re.findall(r"BroadcastHashJoin \[(item|group)", plan)) == broadcast
