"""SparkSession setup for the CLI and tests, and temporary configuration overrides."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # IDs share a common prefix and sort slowly, so prefer shuffled hash joins when partitions safely fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A gold load compiles about 200 generated classes, and a stream reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_conf_lock = threading.Lock()
_users, _usual_values = Counter(), {}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used.

    These settings do not affect results, so the library also works with an externally created session.
    """
    builder = SparkSession.builder.appName("cvelake").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. If threads overlap, the last to exit restores the original values."""
    with _conf_lock:
        for name, value in settings.items():
            _usual_values.setdefault((spark, name), spark.conf.get(name))
            _users[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_lock:
            for name in settings:
                _users[spark, name] -= 1
                if not _users[spark, name]:
                    del _users[spark, name]
                    spark.conf.set(name, _usual_values.pop((spark, name)))
