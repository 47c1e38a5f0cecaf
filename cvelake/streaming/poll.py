"""Streaming job that reads polled search pages and loads new CVEs into bronze, silver and gold."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cvelake.defaults import SITE_URL
from cvelake.functions.sql import columns, alias_expressions
from cvelake.jobs.bronze import load_records
from cvelake.jobs.gold import add_to_gold
from cvelake.jobs.runs import JobRun, logged_run, report_result
from cvelake.jobs.silver import add_to_silver
from cvelake.operators.keys import first_per_key, filter_new_rows
from cvelake.operators.parallel import side_by_side
from cvelake.operators.projection import with_columns
from cvelake.operators.skew import salted_join
from cvelake.operators.staging import stage_table
from cvelake.plans.bronze import from_page_records
from cvelake.schemas import (
    BRONZE,
    FAILED_URLS,
    POLL_COUNTERS,
    POLL_LOG,
    POLLED_URLS,
    WAREHOUSE_TABLES,
)
from cvelake.sources.backups import write_backup
from cvelake.sources.pages import (
    extract_detail_records,
    parse_first_detail_pages,
    parse_pages,
    extract_search_results,
)
from cvelake.sources.warehouse import Warehouse
from cvelake.streaming.batches import follow

JOB_NAME = "poll"

# Row counts taken per search page at each step. The other log counters are derived from these.
_COUNT_COLUMNS = ("found", "unknown", "failed", "scraped", "in_bronze", "in_gold")


def follow_searches(
    pages: DataFrame,
    stored_pages: Callable[[], DataFrame],
    warehouse: Warehouse,
    every: str | None = None,
    site_url: str = SITE_URL,
) -> StreamingQuery:
    """Load the CVEs listed on the search pages in `pages`, using the detail pages from `stored_pages()`.

    Each batch extracts only pages that no earlier batch has extracted, backs up their records as CSV
    and adds them to the layers (insert-only). `poll_log` accounts for every result of every search page.
    URLs without a usable detail page go to `failed_urls` and are retried whenever they are listed again.
    """
    warehouse.check(*WAREHOUSE_TABLES)

    def process_batch(search_pages: DataFrame, tag: str) -> None:
        with logged_run(warehouse, JOB_NAME) as run:
            results = stage_table(
                extract_search_results(parse_pages(search_pages, "search"), site_url)
            )
            new_results = _filter_new_results(results, warehouse.read(BRONZE))
            unique_urls = first_per_key(
                new_results.select("url", "listing"), ["url"], ["listing"]
            )
            pending = stage_table(
                filter_new_rows(unique_urls, warehouse.read(POLLED_URLS), ["url"])
            )
            step_dfs = dict(found=results, unknown=new_results)
            if not pending.isEmpty():
                step_dfs |= _scrape_pending_urls(pending, new_results, stored_pages())
                warehouse[FAILED_URLS].append(step_dfs["failed"], tag)
            if (
                has_records := "scraped" in step_dfs
                and not step_dfs["scraped"].isEmpty()
            ):
                step_dfs |= _load_records(warehouse, step_dfs["scraped"], tag, run)
            log_rows = (
                warehouse[POLL_LOG]
                .append(_build_log_rows(search_pages, step_dfs), tag)
                .rows
            )
            totals = log_rows.selectExpr(
                *(f"nvl(sum({name}), 0) AS {name}" for name in POLL_COUNTERS)
            )
            run.record(
                "search",
                report_result("search results", log_rows, **totals.first().asDict()),
            )
            # Write this last, so a batch that fails earlier sees the same pending URLs on retry.
            if has_records:
                warehouse[POLLED_URLS].append(step_dfs["scraped"], tag)

    return follow(
        pages.filter("page_kind = 'search'"),
        warehouse,
        JOB_NAME,
        process_batch,
        every,
        in_order_of="fetch_id",
    )


def _filter_new_results(results: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the search results for CVEs that no other job has loaded, with `listing` as their sort key.

    A detail page may describe a different CVE than the search result that links to it. Treating this
    job's own CVEs as known would therefore make the output depend on batch boundaries.
    """
    new_ids = filter_new_rows(
        results.select("cve_id").distinct(),
        bronze.filter(f"NOT loaded_by <=> '{JOB_NAME}'"),
        ["cve_id"],
    )
    new_results = salted_join(
        results, stage_table(new_ids), "cve_id", "fetch_id", "left_semi"
    )
    return new_results.selectExpr("*", "struct(fetch_id, result_position) AS listing")


def _scrape_pending_urls(
    pending: DataFrame, unknown: DataFrame, site_pages: DataFrame
) -> dict[str, DataFrame]:
    """Return the scraped records, attributed to the first search page listing them, and the results with no record."""
    records = from_page_records(
        extract_detail_records(parse_first_detail_pages(site_pages, pending))
    ).join(pending, "url")
    scraped = stage_table(
        with_columns(records, fetch_id="listing.fetch_id", record_id="listing.fetch_id")
    )
    failed_urls = pending.join(scraped, "url", "left_anti").select("url")
    return dict(
        scraped=scraped,
        failed=salted_join(unknown, failed_urls, "url", "fetch_id", "left_semi"),
    )


def _load_records(
    warehouse: Warehouse, records: DataFrame, tag: str, run: JobRun
) -> dict[str, DataFrame]:
    """Load `records` into each layer and return the fetch IDs of the rows inserted into bronze and gold."""
    bronze_result, _ = side_by_side(
        warehouse.spark,
        lambda: run.record(
            "bronze", load_records(warehouse, records, ["listing"], JOB_NAME, tag)
        ),
        lambda: write_backup(
            records, warehouse.folder("backups", f"{JOB_NAME}-{tag}").path
        ),
    )
    silver_result = run.record(
        "silver", add_to_silver(warehouse, bronze_result.rows, tag=tag)
    )
    if silver_result.counters["inserted"]:
        run.record("gold", add_to_gold(warehouse, silver_result.rows))
    inserted_dfs = dict(in_bronze=bronze_result.rows, in_gold=silver_result.rows)
    return {
        name: df.selectExpr("record_id AS fetch_id")
        for name, df in inserted_dfs.items()
    }


def _build_log_rows(
    search_pages: DataFrame, step_dfs: dict[str, DataFrame]
) -> DataFrame:
    labelled_dfs = (
        df.selectExpr("fetch_id", f"'{name}' AS tally") for name, df in step_dfs.items()
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    counts = (
        reduce(
            union_by_name, labelled_dfs, search_pages.select("fetch_id", "fetched_at")
        )
        .groupBy("fetch_id")
        .agg(
            *columns(
                fetched_at="max(fetched_at)",
                **{name: f"count_if(tally = '{name}')" for name in _COUNT_COLUMNS},
            )
        )
    )
    return counts.selectExpr(
        "*",
        *alias_expressions(
            total_found="found",
            already_known="found - unknown",
            already_loaded="unknown - failed - scraped",
            bronze_inserted="in_bronze",
            not_inserted="scraped - in_bronze",
            gold_inserted="in_gold",
        ),
    )
