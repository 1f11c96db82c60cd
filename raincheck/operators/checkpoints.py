"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import atexit
import queue
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from raincheck.errors import RaincheckError
from raincheck.sources.filesystem import Location

# A function that writes a DataFrame in one pass and returns the stored copy, such as materialize or snapshot.
Store = Callable[[DataFrame], DataFrame]

_OBSERVATION_WAIT_SECONDS = 30


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may go without one. It gets a temporary folder that goes when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RaincheckError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="raincheck-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_checkpoint_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/raincheck-{purpose}-{uuid.uuid4().hex}"


def new_session_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint root that is deleted when the application exits."""
    return (
        Location(spark, get_checkpoint_root(spark))
        .child_until_exit(f"raincheck-{purpose}")
        .path
        + "/data"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path under the checkpoint root that is deleted when the ``with`` block exits."""
    with Location(spark, get_checkpoint_root(spark)).temporary_child(
        f"raincheck-{purpose}"
    ) as temp_dir:
        yield temp_dir.path + "/data"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate ``rows`` once and return a DataFrame backed by a reliable checkpoint."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def snapshot(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet files that are deleted when the application exits.

    Use it for large DataFrames that benefit from column pruning, and in loops: a checkpoint inherits
    the optimizer's size estimate, which repeated joins inflate without bound, whereas files report
    their actual size.
    """
    return _materialize_as_parquet(
        rows, new_session_temp_path(rows.sparkSession, "snapshot")
    )


@contextmanager
def rolling_snapshots(spark: SparkSession) -> Iterator[Store]:
    """Yield a :func:`snapshot` function for loop state.

    Each call deletes the previous snapshot, and the last one is deleted when the ``with`` block exits.
    """
    with ExitStack() as cleanup_stack:

        def store(rows: DataFrame) -> DataFrame:
            with cleanup_stack.pop_all():
                return _materialize_as_parquet(
                    rows, cleanup_stack.enter_context(scratch_folder(spark, "state"))
                )

        yield store


def _materialize_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observing(
    store: Store, rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with ``store`` and collect numeric or string aggregates in the same pass.

    Observed metrics are delivered through Spark's event queue, which drops events when full. On
    timeout, fall back to aggregating the stored DataFrame.
    """
    metric_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    observation = Observation()
    stored_df = store(rows.observe(observation, *metric_exprs))
    metrics_queue = queue.SimpleQueue()
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        return stored_df, metrics_queue.get(timeout=_OBSERVATION_WAIT_SECONDS)
    except queue.Empty:
        return stored_df, stored_df.agg(*metric_exprs).first().asDict()


def store_and_count(store: Store, rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` with ``store`` and count them in the same pass."""
    stored_df, metrics = observing(store, rows, count=count("*"))
    return stored_df, metrics["count"]
