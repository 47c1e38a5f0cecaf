"""Weekly record counts in tumbling windows, each emitted once when the watermark reaches the end of the week."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cvelake.functions.sql import columns, case_when, let, literal
from cvelake.plans.entries import valid_scores
from cvelake.schemas import CLOSED_WEEKS, INTAKE_LOG, ON_TIME_COUNTS, WEEKLY_ARRIVALS
from cvelake.sources.warehouse import Warehouse
from cvelake.streaming.deliveries import (
    ALLOWED_LATENESS,
    MicroBatch,
    BatchResult,
    StatefulStep,
    process_micro_batches,
)

_SUM_EXPRS = {name: f"sum({name})" for name in ON_TIME_COUNTS}


def close_weeks(
    records: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append a week to `closed_weeks` and evict its state once the watermark reaches the following Monday.

    Counts the on-time records scraped that week, deduplicated within each micro-batch, and how many of them
    have a maximum severity of critical or high. Late records are excluded from these counts even if their
    window is still open. Every micro-batch is accounted for in `weekly_arrivals` and `intake_log`.
    """
    window_step = StatefulStep(
        warehouse, CLOSED_WEEKS, _aggregate_weekly_windows, stores=1
    )

    def process_batch(batch: MicroBatch) -> BatchResult:
        is_late = batch.is_late("scraped_at")
        weekly_counts = (
            batch.rows.distinct()
            .groupBy(*columns(week_start="trunc(date(scraped_at), 'week')"))
            .agg(
                *columns(
                    delivery=str(batch.number),
                    on_time_records=f"count_if(NOT {is_late})",
                    critical_records=f"count_if(NOT {is_late} AND worst = 'CRITICAL')",
                    high_records=f"count_if(NOT {is_late} AND worst = 'HIGH')",
                    late_records=f"count_if({is_late})",
                    latest="max(scraped_at)",
                )
            )
        )
        arrivals = warehouse[WEEKLY_ARRIVALS].append(weekly_counts, batch.tag).rows
        closed_windows, open_window_count = window_step.run(
            batch, arrivals.filter("on_time_records > 0"), "latest"
        )
        agg_exprs = dict(
            on_time="nvl(sum(on_time_records), 0)",
            late="nvl(sum(late_records), 0)",
            latest="max(latest)",
        )
        metrics = arrivals.agg(*columns(**agg_exprs)).first().asDict()
        return BatchResult(
            metrics.pop("latest"),
            metrics
            | dict(closed_weeks=closed_windows.count(), open_weeks=open_window_count),
        )

    max_severity_expr = case_when(
        {
            name: f"array_contains(rated.severity, '{name}')"
            for name in ("CRITICAL", "HIGH")
        }
    )
    with_severity = records.selectExpr(
        "record_id",
        "scraped_at",
        f"{let('rated', valid_scores('severity'), max_severity_expr)} AS worst",
    )
    return process_micro_batches(
        with_severity, warehouse, INTAKE_LOG, process_batch, lateness, every
    )


def compute_weekly_intake(warehouse: Warehouse) -> DataFrame:
    """Return the `closed` flag, final or running counts, and late record count for each week that has records.

    A week with only late records is marked closed like any other, but is never written to `closed_weeks`.
    """
    (watermark,) = warehouse.read(INTAKE_LOG).selectExpr("max(next_horizon)").first()
    sum_columns = columns(**_SUM_EXPRS, late_records="sum(late_records)")
    running_counts = (
        warehouse.read(WEEKLY_ARRIVALS).groupBy("week_start").agg(*sum_columns)
    )
    final_counts = warehouse.read(CLOSED_WEEKS).selectExpr(
        "week_start", "struct(*) AS final"
    )
    return running_counts.join(final_counts, "week_start", "left").selectExpr(
        "week_start",
        f"(cast(date_add(week_start, 7) AS timestamp_ntz) <= {literal(watermark)}) IS TRUE AS closed",
        *(f"nvl(final.{name}, {name}) AS {name}" for name in ON_TIME_COUNTS),
        "late_records",
    )


def _aggregate_weekly_windows(arrivals: DataFrame) -> DataFrame:
    """Sum the counts in weekly windows, offset four days from the epoch (1970-01-01) to start on Mondays."""
    return arrivals.groupBy(
        F.window("event_time", "7 days", startTime="4 days"), "week_start"
    ).agg(*columns(**_SUM_EXPRS))
