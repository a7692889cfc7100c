"""Registry of ready-to-run jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    analytics,
    audits,
    ingestion,
    learning,
    live,
    publishing,
    reads,
    statistics,
    storage,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    publishing,
    ingestion,
    storage,
    reads,
    statistics,
    audits,
    analytics,
    live,
    learning,
)


def discover_jobs() -> dict[str, Job]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
