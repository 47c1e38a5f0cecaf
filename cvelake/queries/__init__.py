"""Entry points that run each job and report on a snapshot, as functions of `(spark, data_dir)`.

`data_dir` holds the tables as `<name>.parquet` and is read-only. Jobs work on a copy of the
tables they modify, in a new directory under `spark.checkpoint.dir`. The `sql` directory holds a
plain SQL reference implementation of each query for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cvelake.queries import (
    bronze,
    classifier,
    dashboards,
    gold,
    landing,
    silver,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (landing, bronze, silver, gold, dashboards, classifier, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
