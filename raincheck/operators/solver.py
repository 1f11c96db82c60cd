"""Conjugate gradient solver for a sparse system whose matrix and vectors are DataFrames.

Uses the Chronopoulos and Gear (1989) recurrences, which compute both inner products together. Each
iteration is therefore a single Spark action that returns only three scalars to the driver.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from raincheck.errors import RaincheckError
from raincheck.operators.checkpoints import observing, rolling_snapshots, snapshot
from raincheck.operators.frames import union_all
from raincheck.operators.joins import SaltedJoin, estimate_total_bytes
from raincheck.session import get_broadcast_threshold, map_concurrently

Transform = Callable[[DataFrame], DataFrame]


def solve_ridge_system(
    entries: DataFrame,
    targets: DataFrame,
    penalty: float,
    tolerance: float = 1e-10,
    max_steps: int = 500,
) -> DataFrame:
    """Solve ``(penalty * I + sum of scale * a * transpose(a) over groups) x = target``.

    ``entries`` holds each group's sparse vector ``a`` as ``(group, item, weight, scale)``; the full
    matrix must be positive definite. ``targets`` is ``(item, target)``. Returns ``(item, x)`` once every
    item's residual, divided by its diagonal entry, is within the tolerance.
    """
    entries = snapshot(entries)
    x = col("x")
    residual = col("residual")
    direction = col("direction")
    a_direction = col("bend")
    # With A as the system matrix: `z` is the Jacobi-preconditioned residual, `a_z` is A @ z, and
    # `a_direction` (the `bend` column) is A @ direction.
    z = residual / col("diagonal")
    a_z = col("product") + penalty * z
    metric_aggs = {
        "norm": F.sum(residual * z),
        "curvature": F.sum(a_z * z),
        "worst": F.max(F.abs(z)),
    }

    diagonal = entries.groupBy("item").agg(
        (F.sum(col("scale") * col("weight") ** 2) + penalty).alias("diagonal")
    )
    state = diagonal.join(
        targets.select("item", col("target").alias("residual")), "item"
    )
    state = snapshot(
        state.withColumns({name: lit(0.0) for name in ("x", "direction", "bend")})
    )
    # Aggregating the state together with the product terms avoids the extra shuffle of a join.
    sum_aggs = [
        F.sum(name).alias(name)
        for name in (*state.columns, "product")
        if name != "item"
    ]
    norm = alpha = None
    with _matvec_operator(
        entries, max_steps
    ) as compute_product_terms, rolling_snapshots(
        entries.sparkSession
    ) as take_snapshot:
        for _ in range(max_steps):
            terms = compute_product_terms(state.select("item", z.alias("value")))
            state, metrics = observing(
                take_snapshot,
                union_all([state, terms]).groupBy("item").agg(*sum_aggs),
                **metric_aggs,
            )
            if (metrics["worst"] or 0.0) <= tolerance:
                return snapshot(state.select("item", "x"))

            beta = metrics["norm"] / norm if norm else 0.0
            norm = metrics["norm"]
            alpha = norm / (
                metrics["curvature"] - (beta * norm / alpha if beta else 0.0)
            )
            state = state.withColumns(
                {"direction": z + beta * direction, "bend": a_z + beta * a_direction}
            )
            state = state.withColumns(
                {"x": x + alpha * direction, "residual": residual - alpha * a_direction}
            ).drop("product")
    raise RaincheckError(f"conjugate gradients did not converge in {max_steps} steps")


@contextmanager
def _matvec_operator(entries: DataFrame, max_steps: int) -> Iterator[Transform]:
    """Yield a function that maps a vector ``(item, value)`` to its matrix-vector product terms ``(item, product)``.

    Item and group vectors each have a fixed size, so each join strategy is chosen once. Neither strategy
    reshuffles the entries. Every iteration has a new vector, and broadcasting collects it on the driver,
    so the combined size of all ``max_steps`` vectors must fit within the broadcast threshold.
    """
    with ExitStack() as stack:

        def make_joiner(key: str) -> Transform:
            zero_vector = entries.groupBy(key).agg(lit(0.0).alias("value"))
            size_bytes = (
                zero_vector.agg(estimate_total_bytes(zero_vector.schema)).first()[0]
                or 0
            )
            if size_bytes * max_steps <= get_broadcast_threshold(entries.sparkSession):
                return lambda vector: entries.join(broadcast(vector), key)
            return stack.enter_context(SaltedJoin(entries, [key]).pinned()).join

        join_on_item, join_on_group = map_concurrently(
            entries.sparkSession, ("item", "group"), make_joiner
        )
        term = col("weight") * col("value")

        def compute_product_terms(vector: DataFrame) -> DataFrame:
            group_vector = (
                join_on_item(vector)
                .groupBy("group")
                .agg(F.sum(col("scale") * term).alias("value"))
            )
            return join_on_group(group_vector).select("item", term.alias("product"))

        yield compute_product_terms
