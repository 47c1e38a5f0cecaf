"""Scheduled refresh of the bronze, silver and gold layers."""

from datetime import datetime

from pyspark.sql import DataFrame

from cvelake.defaults import utc_now
from cvelake.jobs.bronze import load_records
from cvelake.jobs.gold import load_gold
from cvelake.jobs.runs import JobResult, logged_run
from cvelake.jobs.silver import load_silver
from cvelake.operators.parallel import side_by_side
from cvelake.plans.audit import row_counts
from cvelake.plans.bronze import with_record_fields
from cvelake.schemas import WAREHOUSE_TABLES
from cvelake.sources.backups import write_backup
from cvelake.sources.warehouse import Warehouse


def refresh(
    warehouse: Warehouse, records: DataFrame, run_time: datetime | None = None
) -> JobResult:
    """Back up and load `records`, rebuild silver and gold, and return the row count of every table.

    A failed stage aborts the run and is logged in `job_runs` with the counters of the preceding
    stages. Every stage is idempotent, so the whole run is safe to retry.
    """
    run_time = run_time or utc_now()
    backup_path = warehouse.folder("backups", f"refresh-{run_time:%Y%m%d-%H%M%S}").path
    with logged_run(warehouse, "refresh") as run:
        side_by_side(
            warehouse.spark,
            lambda: run.record(
                "bronze", load_records(warehouse, records, run_time=run_time)
            ),
            lambda: write_backup(with_record_fields(records), backup_path),
        )
        run.record("silver", load_silver(warehouse, run_time=run_time))
        run.record("gold", load_gold(warehouse, run_time=run_time))
    return JobResult(
        row_counts({spec: warehouse.stored(spec) for spec in WAREHOUSE_TABLES}),
        run.counters,
    )
