"""Incrementally update silver and gold from a stream of CVE revisions."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.streaming import StreamingQuery

from cvelake.defaults import utc_now
from cvelake.functions.sql import columns
from cvelake.jobs.gold import replace_cves
from cvelake.jobs.runs import report_result
from cvelake.operators.keys import last_per_key
from cvelake.operators.parallel import side_by_side
from cvelake.operators.projection import with_columns
from cvelake.operators.staging import stage_with_metrics
from cvelake.plans.bronze import (
    normalise,
    filter_by_ids,
    with_clean_ids,
    with_record_fields,
)
from cvelake.plans.silver import apply_quality_checks, detect_changes, build_silver_rows
from cvelake.schemas import GOLD_TABLES, NO_DICTIONARY_OPTIONS, REVISION_LOG, SILVER
from cvelake.sources.warehouse import Warehouse
from cvelake.streaming.batches import follow


def apply_revisions(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch's latest valid revisions into silver and replace the changed CVEs in gold.

    A revision applies only if it was modified later than the stored one, so ties go to the lowest `record_id`
    provided batches arrive in that order. `revision_log` counts each batch's records as rejected (failed
    quality checks), inserted, updated or outdated (including duplicates).

    Silver stores each batch's changes under its tag, so a retry after a failure applies the same changes to gold.
    """
    warehouse.check(SILVER, *GOLD_TABLES)
    silver_table = warehouse[SILVER]
    log_table = warehouse[REVISION_LOG]

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if log_table.tagged(tag):
            return
        now, input_observation = utc_now(), Observation()
        cleaned = _clean_records(
            batch_df.observe(input_observation, *columns(rows="count(*)")), now
        )
        candidates, candidate_metrics = stage_with_metrics(
            cleaned, NO_DICTIONARY_OPTIONS, rows="count(*)"
        )
        received_count = input_observation.get["rows"]
        valid_count = candidate_metrics["rows"]
        changes = silver_table.upsert(
            _filter_newer_than_stored(candidates, silver_table.read()), tag
        )
        gold_counters, updated_count = side_by_side(
            warehouse.spark,
            lambda: replace_cves(warehouse, changes.rows, now) if changes.count else {},
            changes.rows.filter("merge_action = 'updated'").count,
        )
        metrics = dict(
            received=received_count,
            rejected=received_count - valid_count,
            outdated=valid_count - changes.count,
        )
        metrics |= dict(inserted=changes.count - updated_count, updated=updated_count)
        log_entry = log_table.append_row(tag, batch=tag, applied_at=now, **metrics)
        report_result("apply revisions", log_entry.rows, **metrics, **gold_counters)

    return follow(
        records, warehouse, "revisions", process_batch, every, in_order_of="record_id"
    )


def _clean_records(records: DataFrame, run_time: datetime) -> DataFrame:
    bronze = with_columns(
        normalise(with_clean_ids(with_record_fields(records))), loaded_at="scraped_at"
    )
    return build_silver_rows(apply_quality_checks(bronze, is_normalised=True), run_time)


def _filter_newer_than_stored(candidates: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the latest candidate per CVE if it is new or more recent than the row in silver.

    Silver is filtered to the batch's IDs first, so a small batch doesn't shuffle the whole table.
    """
    latest = last_per_key(candidates, ["cve_id"], ["last_modified", "~record_id"])
    return detect_changes(filter_by_ids(silver, candidates), latest)
