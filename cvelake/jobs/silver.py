"""Profile and clean bronze, then load it into silver in replace, insert-only or upsert mode."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation

from cvelake.defaults import utc_now
from cvelake.errors import NoDataError
from cvelake.functions.sql import columns
from cvelake.jobs.runs import JobResult, log, ignore_replace_request, report_result
from cvelake.operators.keys import get_existing_keys
from cvelake.operators.sizing import repartition_if_needed
from cvelake.plans.bronze import get_latest_published
from cvelake.plans.native_json import ALLOW_DUPLICATE_KEYS_CONF, with_native_json
from cvelake.plans.profile import coverage_metrics, null_counts, with_version_counts
from cvelake.plans.silver import (
    REMOVAL_RULES,
    apply_quality_checks,
    detect_changes,
    build_silver_rows,
    removal_count_exprs,
    with_typed_arrays,
    union_unchanged_rows,
)
from cvelake.reports.quality import prediction_stats
from cvelake.schemas import BRONZE, LIST_FIELDS, NATIVE_SILVER, SILVER, TYPED_SILVER
from cvelake.session import with_settings
from cvelake.sources.warehouse import Warehouse

MODES = ("replace", "insert_only", "upsert")


def load_silver(
    warehouse: Warehouse,
    mode: str = "replace",
    limit: int | None = None,
    run_time: datetime | None = None,
) -> JobResult:
    """Load all of bronze, or its `limit` most recently published rows, into silver using one of `MODES`."""
    loaders = dict(zip(MODES, (replace_silver, add_to_silver, upsert_silver)))
    if mode not in loaders:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    warehouse.check(BRONZE, SILVER)
    bronze = repartition_if_needed(warehouse.read(BRONZE), "cve_id")
    if limit is not None:
        bronze = get_latest_published(bronze, limit).selectExpr(*bronze.columns)
    return loaders[mode](warehouse, bronze, run_time=run_time)


def replace_silver(
    warehouse: Warehouse, bronze: DataFrame, run_time: datetime | None = None
) -> JobResult:
    """Overwrite silver with the cleaned `bronze` rows and return the new table.

    Raises `NoDataError` and leaves silver unchanged if cleaning removes every row.
    Profile metrics are observed on the uncleaned rows during the write, so bronze is read only once.
    """
    warehouse.check(SILVER)
    observation = Observation()
    checked_df = with_version_counts(apply_quality_checks(bronze)).observe(
        observation, *columns(**_build_profile_metrics())
    )
    written = warehouse[SILVER].write(
        build_silver_rows(checked_df, run_time or utc_now()), "replace"
    )
    counters = _log_profile(observation.get)
    if not written.count:
        raise NoDataError("cleaning leaves no row, so silver stays as it is")
    written.publish()
    prediction_rate = prediction_stats(written.rows).first().prediction_rate
    return report_result(
        "replace silver",
        written.rows,
        **counters,
        loaded=written.count,
        prediction_rate=prediction_rate,
    )


def add_to_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    run_time: datetime | None = None,
    tag: str | None = None,
    replace: bool = False,
    recover_dates: bool = False,
) -> JobResult:
    """Clean and insert the `bronze` rows whose `cve_id` is not yet in silver, and return the inserted rows.

    With `recover_dates`, free-form dates are also parsed, and `rescued` counts the valid rows with a recovered date.
    """
    ignore_replace_request("silver", replace)
    warehouse.check(SILVER)
    table = warehouse[SILVER]
    observation = Observation()
    checked_df = with_version_counts(apply_quality_checks(bronze, recover_dates))
    metrics = _build_profile_metrics()
    cleaned_df = build_silver_rows(
        checked_df.observe(observation, *columns(**metrics)), run_time or utc_now()
    )
    new_df = cleaned_df.join(
        get_existing_keys(table.read(), bronze, ["cve_id"]), "cve_id", "left_anti"
    )
    existing_load = tag and table.tagged(tag)
    written = existing_load or table.append(new_df, tag)
    # When Spark prunes an empty subplan, it also drops any observation attached to it.
    profile = (
        observation.get
        if written.count and not existing_load
        else checked_df.agg(*columns(**metrics)).first().asDict()
    )
    counters = _log_profile(profile) | (
        {"rescued": profile["rescued"]} if recover_dates else {}
    )
    return report_result(
        "add to silver",
        written.rows,
        **counters,
        inserted=written.count,
        skipped=counters["cleaned"] - written.count,
    )


def resume_interrupted_loads(
    warehouse: Warehouse, tag_prefix: str, recover_dates: bool = False
) -> None:
    """Resume an interrupted job by processing its bronze loads that have no silver load with the same tag."""
    bronze_table = warehouse[BRONZE]
    completed_tags = {load.tag for load in warehouse[SILVER].folder.published()}
    for load in bronze_table.folder.published():
        if load.tag.startswith(tag_prefix) and load.tag not in completed_tags:
            add_to_silver(
                warehouse,
                bronze_table.read_loads([load]),
                tag=load.tag,
                recover_dates=recover_dates,
            )


def upsert_silver(
    warehouse: Warehouse, bronze: DataFrame, run_time: datetime | None = None
) -> JobResult:
    """Upsert new and revised CVEs, touching only their buckets, and return all rows with their `merge_action`."""
    warehouse.check(SILVER)
    existing_df = warehouse.read(SILVER)
    changes = (
        warehouse[SILVER]
        .revise(
            detect_changes(
                existing_df,
                build_silver_rows(apply_quality_checks(bronze), run_time or utc_now()),
            )
        )
        .publish()
    )
    updated_count = changes.rows.filter("merge_action = 'updated'").count()
    counters = dict(
        inserted=changes.count - updated_count,
        updated=updated_count,
        unchanged=existing_df.count() - updated_count,
    )
    return report_result(
        "upsert silver", union_unchanged_rows(changes.rows, existing_df), **counters
    )


def write_typed_silver(warehouse: Warehouse) -> JobResult:
    """Write a copy of silver with its two JSON columns parsed into typed arrays."""
    warehouse.check(SILVER)
    written = warehouse[TYPED_SILVER].replace(
        with_typed_arrays(repartition_if_needed(warehouse.read(SILVER), "cve_id"))
    )
    return report_result("typed silver", written.rows, loaded=written.count)


def write_native_silver(warehouse: Warehouse) -> JobResult:
    """Write a copy of silver with its two JSON columns parsed as `VARIANT`, and count the invalid JSON values."""
    warehouse.check(SILVER)
    with with_settings(warehouse.spark, ALLOW_DUPLICATE_KEYS_CONF):
        written = warehouse[NATIVE_SILVER].replace(
            with_native_json(repartition_if_needed(warehouse.read(SILVER), "cve_id"))
        )
    invalid_counts_df = written.rows.agg(
        *columns(
            **{f"invalid_{name}": f"count(invalid_{name})" for name in LIST_FIELDS}
        )
    )
    return report_result(
        "native silver",
        written.rows,
        loaded=written.count,
        **invalid_counts_df.first().asDict(),
    )


def _build_profile_metrics() -> dict[str, str]:
    extra_metrics = dict(
        approx_categories="approx_count_distinct(category)",
        rescued="count_if(recovered_dates > 0 AND removed_by IS NULL)",
    )
    return (
        coverage_metrics()
        | null_counts(BRONZE.required)
        | extra_metrics
        | removal_count_exprs()
    )


def _log_profile(profile: dict) -> dict[str, int]:
    """Log the full profile and return the counts of input rows, rows removed per rule, and cleaned rows."""
    log.info(
        "bronze profile: %s",
        ", ".join(f"{name}={value}" for name, value in profile.items()),
    )
    removed_counts = {rule: profile[rule] for rule in REMOVAL_RULES}
    return dict(
        profiled=profile["total_rows"],
        **removed_counts,
        cleaned=profile["total_rows"] - sum(removed_counts.values()),
    )
