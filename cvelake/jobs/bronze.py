"""Append-only loads into bronze. The first write for each ID wins, and existing rows are never updated."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from cvelake.defaults import utc_now
from cvelake.functions.sql import literal, alias_expressions
from cvelake.jobs.runs import MAX_LOGGED_FAILURES, JobResult, log, report_result
from cvelake.operators.keys import first_new_row_per_key
from cvelake.operators.parallel import side_by_side
from cvelake.operators.projection import with_columns
from cvelake.operators.staging import releasing_staged, stage_table
from cvelake.plans.bronze import normalise, with_clean_ids, with_record_fields
from cvelake.schemas import BRONZE
from cvelake.sources.backups import (
    is_managed_backup,
    read_backup_in_order,
    recover_records,
)
from cvelake.sources.csv_blocks import read_blocks
from cvelake.sources.warehouse import Warehouse


def load_records(
    warehouse: Warehouse,
    records: DataFrame,
    order: Sequence[str] = ("record_id",),
    job: str = "load_records",
    tag: str | None = None,
    run_time: datetime | None = None,
) -> JobResult:
    """Insert the first record, by `order`, for each ID not yet in bronze and return the inserted rows.

    Records without an ID count as failed. Duplicates and existing IDs count as skipped.
    """
    warehouse.check(BRONZE)
    table = warehouse[BRONZE]
    keyed_df = with_clean_ids(with_record_fields(records))
    with releasing_staged(warehouse.spark):
        new_df, (received_count, with_id_count) = side_by_side(
            warehouse.spark,
            lambda: first_new_row_per_key(
                keyed_df.filter("cve_id IS NOT NULL"), table.read(), "cve_id", order
            ),
            keyed_df.selectExpr(
                *alias_expressions(received="count(*)", with_id="count(cve_id)")
            ).first,
        )
        output_df = with_columns(
            normalise(new_df),
            loaded_at=literal(run_time or utc_now()),
            loaded_by=literal(job),
        )
        written = table.append(output_df, tag)
    return report_result(
        job,
        written.rows,
        received=received_count,
        inserted=written.count,
        skipped=with_id_count - written.count,
        failed=received_count - with_id_count,
    )


def restore_files(warehouse: Warehouse, blocks: DataFrame) -> JobResult:
    """Insert the recoverable records from the `csv_blocks` of backup files, preferring earlier files and lines.

    Malformed lines count as failed. Unreadable files have no record count, so they are counted
    separately and logged by name.
    """
    recovered_df = stage_table(recover_records(blocks))
    error_counts = dict(recovered_df.groupBy("problem").count().collect())
    bad_line_count = error_counts.get("bad_line", 0)
    unreadable_count = error_counts.get("unreadable_file", 0)
    if unreadable_count:
        unreadable_df = (
            recovered_df.filter("problem = 'unreadable_file'")
            .select("file_name")
            .orderBy("file_name")
        )
        file_names = ", ".join(
            row.file_name for row in unreadable_df.take(MAX_LOGGED_FAILURES)
        )
        log.warning(
            "skipped %d unreadable backups, among them %s", unreadable_count, file_names
        )
    load_result = _load_restored_records(
        warehouse, recovered_df.filter("problem IS NULL")
    )
    failure_counters = dict(
        failed=load_result.counters["failed"] + bad_line_count,
        bad_lines=bad_line_count,
        unreadable_files=unreadable_count,
    )
    return report_result(
        "restore files", load_result.rows, **load_result.counters | failure_counters
    )


def restore_backup(warehouse: Warehouse, location: str) -> JobResult:
    """Restore from a CSV file, a directory of CSV files, or a backup written by this library (which is streamed)."""
    if is_managed_backup(warehouse.spark, location):
        return _load_restored_records(
            warehouse, stage_table(read_backup_in_order(warehouse.spark, location))
        )
    return restore_files(warehouse, read_blocks(warehouse.spark, location))


def _load_restored_records(warehouse: Warehouse, records: DataFrame) -> JobResult:
    return load_records(warehouse, records, ("file_name", "position"), job="restore")
