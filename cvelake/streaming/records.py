"""Streaming jobs over scraped records. Jobs that keep the first record per key require batches in `record_id` order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cvelake.defaults import utc_now
from cvelake.functions.dates import period_start
from cvelake.functions.sql import columns, literal, alias_expressions
from cvelake.jobs.bronze import load_records
from cvelake.jobs.runs import logged_run
from cvelake.jobs.silver import add_to_silver
from cvelake.operators.keys import first_per_key, last_per_key, filter_new_rows
from cvelake.operators.projection import with_timestamps
from cvelake.operators.staging import stage
from cvelake.plans.bronze import filter_records_with_id, with_clean_ids
from cvelake.schemas import (
    BRONZE,
    DAILY_SIGHTINGS,
    INGEST_COUNTERS,
    LATEST_REVISIONS,
    SEEN_IDS,
    SILVER,
)
from cvelake.sources.warehouse import Warehouse
from cvelake.streaming.batches import follow

POLL_INTERVAL_HOURS = 6


def ingest(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Insert the first record of each CVE into bronze and, if it passes the quality checks, into silver."""
    warehouse.check(BRONZE, SILVER)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with logged_run(warehouse, "ingest") as run:
            bronze_result = run.record(
                "bronze", load_records(warehouse, batch_df, job="ingest", tag=tag)
            )
            run.record("silver", add_to_silver(warehouse, bronze_result.rows, tag=tag))

    return follow(
        records, warehouse, "ingest", process_batch, every, in_order_of="record_id"
    )


def drop_repeats(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate records by CVE and scrape day, and append them to `daily_sightings`."""
    table = warehouse[DAILY_SIGHTINGS]
    dedup_keys = ["cve_id", "scrape_day"]

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # File statistics let the scan skip all data from before the batch's earliest day.
        (earliest_day,) = batch_df.selectExpr("min(scrape_day)").first()
        existing = table.read().filter(f"scrape_day >= {literal(earliest_day)}")
        table.append(
            filter_new_rows(
                first_per_key(batch_df, dedup_keys, ["record_id"]), existing, dedup_keys
            ),
            tag,
        )

    daily_records = filter_records_with_id(records).selectExpr(
        "*", "date(scraped_at) AS scrape_day"
    )
    return follow(
        DAILY_SIGHTINGS.conform(daily_records),
        warehouse,
        "drop_repeats",
        process_batch,
        every,
        in_order_of="record_id",
    )


def keep_latest_revisions(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest revision of each CVE into `latest_revisions`, regardless of arrival order.

    Each batch scans three columns of the table and rewrites the buckets in which an incoming row
    supersedes the stored one.
    """
    table = warehouse[LATEST_REVISIONS]
    sort_key = "struct(last_modified, ~record_id AS seniority)"

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        latest = stage(last_per_key(batch_df, ["cve_id"], [sort_key]))
        existing = table.lookup(latest, "last_modified", "record_id").selectExpr(
            "cve_id", f"{sort_key} AS held"
        )
        changes = latest.join(existing, "cve_id", "left").filter(
            f"held IS NULL OR {sort_key} > held"
        )
        table.upsert(
            changes.selectExpr("*", f"{literal(utc_now())} AS updated_at"), tag
        )

    revisions = with_timestamps(
        filter_records_with_id(records), last_modified="last_modified"
    ).filter("last_modified IS NOT NULL")
    column_names = [name for name in LATEST_REVISIONS.types if name != "updated_at"]
    return follow(
        revisions.selectExpr(*column_names),
        warehouse,
        "latest_revisions",
        process_batch,
        every,
    )


def count_ingest(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count received, rejected, inserted and skipped records per polling period in `ingest_counters`.

    Each ID is counted as inserted once, in the period of its first record, unless it is already in bronze.
    """
    warehouse.check(BRONZE)
    seen_ids_table = warehouse[SEEN_IDS]
    counters_table = warehouse[INGEST_COUNTERS]

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        first_records = first_per_key(
            batch_df.filter("cve_id IS NOT NULL"), ["cve_id"], ["record_id"]
        )
        known_ids = (
            warehouse.read(BRONZE)
            .select("cve_id")
            .union(seen_ids_table.read().select("cve_id"))
        )
        inserted = seen_ids_table.append(
            filter_new_rows(first_records, known_ids, ["cve_id"]), tag
        ).rows
        partial_counts = (
            batch_df.selectExpr(
                "period_start",
                *alias_expressions(
                    received="1", rejected="int(cve_id IS NULL)", inserted="0"
                ),
            )
            .union(inserted.selectExpr("period_start", "0", "0", "1"))
            .union(counters_table.lookup(batch_df, "received", "rejected", "inserted"))
        )
        totals = partial_counts.groupBy("period_start").agg(
            *columns(**{name: f"sum({name})" for name in partial_counts.columns[1:]})
        )
        counters_table.upsert(
            totals.selectExpr("*", "received - rejected - inserted AS skipped"), tag
        )

    period_expr = f"{period_start('scraped_at', POLL_INTERVAL_HOURS)} AS period_start"
    records_with_period = with_clean_ids(records).selectExpr(
        "cve_id", "record_id", period_expr
    )
    return follow(
        records_with_period,
        warehouse,
        "counters",
        process_batch,
        every,
        in_order_of="record_id",
    )
