"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from raincheck.jobs import (
    checking,
    ingest,
    learning,
    loading,
    modelling,
    replaying,
    reporting,
    updating,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingest,
        modelling,
        loading,
        updating,
        checking,
        reporting,
        learning,
        replaying,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
