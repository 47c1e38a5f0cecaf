"""Import records from emailed advisories, which have manually entered, free-form dates."""

import uuid

from pyspark.sql import DataFrame

from cvelake.functions.sql import alias_expressions
from cvelake.jobs.bronze import load_records
from cvelake.jobs.runs import JobResult, JobRun
from cvelake.jobs.silver import add_to_silver, resume_interrupted_loads
from cvelake.plans.silver import apply_quality_checks
from cvelake.schemas import BRONZE, SILVER
from cvelake.sources.warehouse import Warehouse

_TAG_PREFIX = "import-"


def import_records(warehouse: Warehouse, records: DataFrame) -> JobResult:
    """Insert `records` into bronze as is, and into silver with their free-form dates parsed.

    Returns each CVE that is new to bronze with its dates and `outcome`: the data quality rule that
    rejected it, `known` if it was already in silver, or `inserted`.
    """
    warehouse.check(BRONZE, SILVER)
    resume_interrupted_loads(warehouse, _TAG_PREFIX, recover_dates=True)
    run = JobRun()
    tag = _TAG_PREFIX + uuid.uuid4().hex
    new_bronze_df = run.record(
        "bronze", load_records(warehouse, records, job="import", tag=tag)
    ).rows
    new_silver_df = run.record(
        "silver", add_to_silver(warehouse, new_bronze_df, tag=tag, recover_dates=True)
    ).rows
    audit_df = apply_quality_checks(new_bronze_df, recover_dates=True).join(
        new_silver_df.selectExpr("cve_id", "'inserted' AS added"), "cve_id", "left"
    )
    date_exprs = alias_expressions(
        published_date="published_at", last_modified="modified_at"
    )
    outcome_expr = "coalesce(removed_by, added, 'known') AS outcome"
    return JobResult(
        audit_df.selectExpr(
            "cve_id", "record_id", "title", *date_exprs, "recovered_dates", outcome_expr
        ),
        run.counters,
    )
