"""Backfill a list of CVEs from previously stored detail pages."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from cvelake.jobs.bronze import load_records
from cvelake.jobs.runs import JobResult, JobRun, report_result
from cvelake.jobs.silver import add_to_silver, resume_interrupted_loads
from cvelake.operators.keys import filter_new_rows
from cvelake.operators.parallel import side_by_side
from cvelake.operators.staging import stage, stage_table
from cvelake.plans.bronze import from_page_records
from cvelake.plans.id_lists import extract_ids
from cvelake.schemas import BRONZE, SILVER, TableSpec, require_columns
from cvelake.sources.pages import extract_detail_records, parse_first_detail_pages
from cvelake.sources.warehouse import Warehouse

_SILVER_TAG_PREFIX = "backfill-"


def backfill_bronze(
    warehouse: Warehouse,
    ids: DataFrame,
    site_pages: DataFrame,
    known_in: Sequence[TableSpec] = (BRONZE,),
    tag: str | None = None,
) -> JobResult:
    """Insert a record for each listed CVE missing from the `known_in` tables and return the inserted rows.

    Records are keyed by the ID parsed from the page. A URL counts as failed if it has no usable
    page or its page has no ID.
    """
    require_columns(ids, "the id list", "cve_id", "url")
    warehouse.check(*known_in)
    existing_ids = reduce(
        DataFrame.union, (warehouse.read(spec).select("cve_id") for spec in known_in)
    )
    urls = stage_table(
        filter_new_rows(extract_ids(ids).distinct(), existing_ids, ["cve_id"])
        .select("url")
        .distinct()
    )
    records, total_count, pending_count = side_by_side(
        warehouse.spark,
        lambda: stage(
            from_page_records(
                extract_detail_records(parse_first_detail_pages(site_pages, urls))
            )
        ),
        ids.count,
        urls.count,
    )
    load_result = load_records(
        warehouse, records, order=("fetch_id",), job="backfill", tag=tag
    )
    scraped_count = load_result.counters["received"]
    return report_result(
        "backfill bronze",
        load_result.rows,
        total=total_count,
        pending=pending_count,
        scraped=scraped_count,
        inserted=load_result.counters["inserted"],
        skipped=load_result.counters["skipped"],
        failed=pending_count - scraped_count + load_result.counters["failed"],
    )


def backfill_silver(
    warehouse: Warehouse, ids: DataFrame, site_pages: DataFrame
) -> JobResult:
    """Backfill and clean CVEs missing from both bronze and silver, and return the resulting new silver rows."""
    warehouse.check(BRONZE, SILVER)
    resume_interrupted_loads(warehouse, _SILVER_TAG_PREFIX)
    run = JobRun()
    tag = _SILVER_TAG_PREFIX + uuid.uuid4().hex
    bronze_result = run.record(
        "bronze", backfill_bronze(warehouse, ids, site_pages, (BRONZE, SILVER), tag)
    )
    silver_result = run.record(
        "silver", add_to_silver(warehouse, bronze_result.rows, tag=tag)
    )
    return JobResult(silver_result.rows, run.counters)
