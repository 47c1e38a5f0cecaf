"""Job results and run logging."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cvelake.defaults import utc_now
from cvelake.functions.sql import literal, alias_expressions
from cvelake.schemas import JOB_RUNS
from cvelake.sources.warehouse import Warehouse

# Maximum number of failures listed in a warning. All failures are still counted.
MAX_LOGGED_FAILURES = 20

log = logging.getLogger("cvelake")


@dataclass(frozen=True)
class JobResult:
    """The rows a job wrote or aggregated, and its counters."""

    rows: DataFrame
    counters: dict[str, float]


@dataclass
class JobRun:
    """Counters accumulated across the stages of a run."""

    counters: dict[str, float] = field(default_factory=dict)

    def record(self, stage: str, outcome: JobResult) -> JobResult:
        self.counters |= {
            f"{stage}_{name}": value for name, value in outcome.counters.items()
        }
        return outcome


def report_result(job: str, rows: DataFrame, /, **counters: float) -> JobResult:
    log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in counters.items())
    )
    return JobResult(rows, counters)


def ignore_replace_request(layer: str, replace: bool) -> None:
    """Warn if `replace` is set. Insert-only jobs accept the flag only so that callers can share settings."""
    if replace:
        log.warning(
            "this load only adds to %s; the request to replace it is ignored", layer
        )


@contextmanager
def logged_run(warehouse: Warehouse, job: str) -> Iterator[JobRun]:
    """Append a row to `job_runs` when the block exits, whether it succeeds or fails."""
    run, started_at, error = JobRun(), utc_now(), None
    try:
        yield run
    except BaseException as exc:
        error = f"{type(exc).__name__}: {exc}"
        raise
    finally:
        counters_sql = ", ".join(
            f"{literal(name)}, double({literal(value)})"
            for name, value in run.counters.items()
        )
        values = dict(
            job=job,
            started_at=started_at,
            finished_at=utc_now(),
            succeeded=error is None,
            error=error,
        )
        row_exprs = alias_expressions(
            **{name: literal(value) for name, value in values.items()},
            counters=f"map({counters_sql})",
        )
        warehouse[JOB_RUNS].append(
            warehouse.spark.range(1, numPartitions=1).selectExpr(*row_exprs)
        )
