"""Watermark-based deduplication of an unbounded CVE stream, keeping only recent IDs in state."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cvelake.functions.sql import columns, case_when
from cvelake.operators.keys import first_per_key
from cvelake.operators.projection import evaluate_once
from cvelake.plans.bronze import with_clean_ids
from cvelake.schemas import PASSED_RECORDS, SIGHTING_LOG, SIGHTING_OUTCOMES, SIGHTINGS
from cvelake.sources.warehouse import Warehouse
from cvelake.streaming.deliveries import (
    ALLOWED_LATENESS,
    MicroBatch,
    BatchResult,
    StatefulStep,
    process_micro_batches,
)


def suppress_repeats(
    records: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
    state_stores: int | None = None,
) -> StreamingQuery:
    """Append each record to `passed_records` unless its ID is in state or appears earlier in the micro-batch.

    An ID stays in state until the watermark reaches the emitted record's scrape time plus `lateness`.
    Late and duplicate records don't extend that. Each distinct record is written to `sightings` with its
    outcome: `no_id`, `late`, `repeat` or `passed`. `sighting_log` records the outcome counts and state size
    per micro-batch. Records without an ID don't advance the watermark.
    """
    dedup_step = StatefulStep(
        warehouse, PASSED_RECORDS, _deduplicate_stream, state_stores
    )

    def process_batch(batch: MicroBatch) -> BatchResult:
        batch_df = batch.rows.selectExpr("*", f"{batch.number} AS delivery")
        is_late = batch.is_late("scraped_at")
        on_time = batch_df.filter(f"cve_id IS NOT NULL AND NOT {is_late}")
        first_records = first_per_key(on_time, ["cve_id"], ["record_id"])
        heartbeat = on_time.agg(*columns(scraped_at="max(scraped_at)"))
        emitted, state_size = dedup_step.run(
            batch,
            first_records.unionByName(heartbeat, allowMissingColumns=True),
            "scraped_at",
        )

        distinct_records = batch_df.select(
            "record_id", "delivery", "cve_id", "scraped_at"
        ).dropDuplicates(["record_id"])
        flagged = distinct_records.join(
            emitted.selectExpr("record_id", "true AS passes"), "record_id", "left"
        )
        outcome_expr = case_when(
            dict(no_id="cve_id IS NULL", late=is_late, passed="passes"),
            otherwise="repeat",
        )
        outcomes = (
            warehouse[SIGHTINGS]
            .append(flagged.selectExpr("*", f"{outcome_expr} AS outcome"), batch.tag)
            .rows
        )
        count_exprs = {
            name: f"count_if(outcome = '{name}')" for name in SIGHTING_OUTCOMES
        }
        metrics = (
            outcomes.agg(
                *columns(**count_exprs, latest="max(nvl2(cve_id, scraped_at, NULL))")
            )
            .first()
            .asDict()
        )
        return BatchResult(
            metrics.pop("latest"), metrics | dict(remembered_ids=state_size)
        )

    return process_micro_batches(
        with_clean_ids(records), warehouse, SIGHTING_LOG, process_batch, lateness, every
    )


def _deduplicate_stream(firsts: DataFrame) -> DataFrame:
    """Deduplicate by `cve_id` within the watermark.

    The heartbeat row has no ID. It only advances the watermark using the micro-batch's latest event time,
    which may belong to a duplicate.
    """
    return (
        evaluate_once(firsts, cve_id="cve_id")
        .filter("cve_id IS NOT NULL")
        .dropDuplicatesWithinWatermark(["cve_id"])
    )
