"""Export lists of CVE IDs as CSV."""

from pyspark.sql import DataFrame

from cvelake.defaults import ALL_YEARS, SITE_URL, SLICE_YEARS
from cvelake.errors import NoDataError
from cvelake.functions.sql import alias_expressions
from cvelake.jobs.runs import MAX_LOGGED_FAILURES, JobResult, log, report_result
from cvelake.operators.staging import stage
from cvelake.plans.id_lists import id_list, unreadable_archives, filter_by_id_year
from cvelake.sources.csv_files import write_csv
from cvelake.sources.feeds import parse_feed_items


def export_feed_ids(
    files: DataFrame, location: str, years: range = ALL_YEARS, site_url: str = SITE_URL
) -> JobResult:
    """Extract CVE IDs from the feed archives in `files` and export them as one deduplicated list."""
    items = stage(parse_feed_items(files, years))
    counts = items.selectExpr(
        *alias_expressions(
            archives="count_if(position = 1)",
            failed="count(error)",
            id_rows="count(cve_id)",
        )
    )
    counters = counts.first().asDict()
    if counters["failed"]:
        failures = (
            unreadable_archives(items).orderBy("file_name").take(MAX_LOGGED_FAILURES)
        )
        examples = "; ".join(
            f"{failure.file_name} ({failure.error})" for failure in failures
        )
        log.warning(
            "skipped %d unreadable archives, among them %s",
            counters["failed"],
            examples,
        )
    if counters["failed"] == counters["archives"]:
        raise NoDataError("no feed archive could be read")
    ids = id_list(items, site_url)
    return report_result(
        "feed ids", ids, **counters, unique_ids=write_csv(ids, location)
    )


def export_year_slice(
    ids: DataFrame, location: str, years: range = SLICE_YEARS
) -> JobResult:
    """Export the rows whose CVE ID year is in `years`."""
    filtered_df = filter_by_id_year(ids, years)
    return report_result(
        "year slice", filtered_df, kept=write_csv(filtered_df, location)
    )
