"""Queries that run each streaming job until it has processed all snapshot data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cvelake.functions.sql import alias_expressions
from cvelake.jobs.gold import load_gold
from cvelake.operators.parallel import side_by_side
from cvelake.operators.projection import with_timestamps
from cvelake.operators.sizing import bucket_count, shuffle_partitions
from cvelake.operators.staging import new_scratch_dir
from cvelake.plans import audit
from cvelake.plans.gold import Gold
from cvelake.queries.inputs import SNAPSHOT_DAY, SNAPSHOT_TIME, read, working_copy
from cvelake.schemas import (
    BRONZE,
    CRITICAL_ALERTS,
    DAILY_SIGHTINGS,
    FACTS,
    GOLD_TABLES,
    INGEST_COUNTERS,
    LATEST_REVISIONS,
    POLL_LOG,
    PUBLICATION_TRENDS,
    SCRAPED_RECORDS,
    SIGHTINGS,
    SILVER,
    SITE_PAGES,
    VENDOR_TOTALS,
)
from cvelake.sources.snapshot import Snapshot
from cvelake.sources.warehouse import Warehouse
from cvelake.streaming import alerts, poll, records, repeats, revisions, silver, weeks
from cvelake.streaming.replay import prepare_deliveries, replay

# Number of micro-batches used to replay a snapshot's records.
NUM_MICRO_BATCHES = 10
NUM_REVISION_BATCHES = 3


def live_poll_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest polled search pages into bronze, silver and gold, and return each new CVE's load status in gold."""
    warehouse = _run_polling(spark, data_dir)
    gold = Gold(warehouse.stored)
    inserted_df = (
        warehouse.read(BRONZE)
        .filter(f"loaded_by = '{poll.JOB_NAME}'")
        .select("cve_id", "title", "url", "published_date")
    )
    reference_counts_df = audit.count_key_references(
        "cve_id", cves=gold.cves, facts=gold.facts, links=gold.bridge
    )
    return (
        with_timestamps(inserted_df, published_date="published_date")
        .join(reference_counts_df, "cve_id", "left")
        .selectExpr(
            *inserted_df.columns,
            *alias_expressions(
                in_gold="cves <=> 1",
                fact_count="int(coalesce(facts, 0))",
                link_count="int(coalesce(links, 0))",
            ),
        )
    )


def live_poll_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest polled search pages into bronze, silver and gold, and return the log of outcomes per page."""
    return _run_polling(spark, data_dir).read(POLL_LOG)


def stream_records_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the record stream into empty bronze and silver tables and return silver."""
    warehouse = working_copy(spark, data_dir, empty=[BRONZE, SILVER])
    records.ingest(
        Snapshot(spark, data_dir).stream(SCRAPED_RECORDS), warehouse
    ).awaitTermination()
    return warehouse.read(SILVER).selectExpr(
        "cve_id",
        "record_id",
        "title",
        "description",
        "category",
        "published_date",
        "last_modified",
        "remotely_exploit",
        "source_identifier",
        "url",
    )


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the record stream by CVE and day and return the retained rows."""
    warehouse = working_copy(spark, data_dir)
    records.drop_repeats(
        Snapshot(spark, data_dir).stream(SCRAPED_RECORDS), warehouse
    ).awaitTermination()
    return warehouse.read(DAILY_SIGHTINGS)


def stream_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track and return the latest revision of each CVE in the record stream."""
    warehouse = working_copy(spark, data_dir)
    records.keep_latest_revisions(
        Snapshot(spark, data_dir).stream(SCRAPED_RECORDS), warehouse
    ).awaitTermination()
    return warehouse.read(LATEST_REVISIONS).drop("updated_at")


def stream_ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed record counts by ingestion outcome for each six-hour window."""
    warehouse = working_copy(spark, data_dir, BRONZE)
    records.count_ingest(
        Snapshot(spark, data_dir).stream(SCRAPED_RECORDS), warehouse
    ).awaitTermination()
    return warehouse.read(INGEST_COUNTERS)


def stream_publication_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of streamed silver CVEs by publication week and month."""
    warehouse = working_copy(spark, data_dir)
    silver.track_publications(
        Snapshot(spark, data_dir).stream(SILVER), warehouse
    ).awaitTermination()
    return warehouse.read(PUBLICATION_TRENDS)


def stream_vendor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build a vendor dimension from streamed silver CVEs and return it."""
    warehouse = working_copy(spark, data_dir)
    silver.grow_vendor_totals(
        Snapshot(spark, data_dir).stream(SILVER), warehouse
    ).awaitTermination()
    return warehouse.read(VENDOR_TOTALS)


def stream_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and return vendor alerts for streamed critical ratings of recent CVEs."""
    warehouse = working_copy(spark, data_dir, *GOLD_TABLES)
    alerts.alert_vendors(
        Snapshot(spark, data_dir).stream(FACTS), warehouse, today=SNAPSHOT_DAY
    ).awaitTermination()
    return warehouse.read(CRITICAL_ALERTS)


def stream_bounded_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the records, deduplicating by CVE with a one-day state TTL, and return each record's outcome."""
    warehouse = working_copy(spark, data_dir)
    scraped_df = read(spark, data_dir, SCRAPED_RECORDS)
    num_state_stores = min(
        bucket_count(scraped_df, least=2), shuffle_partitions(scraped_df)
    )
    job = partial(
        repeats.suppress_repeats, warehouse=warehouse, state_stores=num_state_stores
    )
    replay(scraped_df, "record_id", NUM_MICRO_BATCHES, new_scratch_dir(spark), job)
    return warehouse.read(SIGHTINGS)


def stream_close_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the records, emitting each weekly ingestion window once final, and return closed and open windows."""
    warehouse = working_copy(spark, data_dir)
    scraped_df = read(spark, data_dir, SCRAPED_RECORDS).select(
        "record_id", "scraped_at", "cvss_scores"
    )
    replay(
        scraped_df,
        "record_id",
        NUM_MICRO_BATCHES,
        new_scratch_dir(spark),
        partial(weeks.close_weeks, warehouse=warehouse),
    )
    return weeks.compute_weekly_intake(warehouse)


def stream_revisions_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from silver, upsert the replayed records into both, and return each CVE's state in both layers."""
    warehouse = working_copy(spark, data_dir, SILVER, empty=GOLD_TABLES)
    replay_args = (
        read(spark, data_dir, SCRAPED_RECORDS),
        "record_id",
        NUM_REVISION_BATCHES,
        new_scratch_dir(spark),
    )
    side_by_side(
        spark,
        partial(load_gold, warehouse, run_time=SNAPSHOT_TIME),
        partial(prepare_deliveries, *replay_args),
    )
    replay(*replay_args, partial(revisions.apply_revisions, warehouse=warehouse))
    initial_ids_df = read(spark, data_dir, SILVER).selectExpr(
        "cve_id", "true AS was_given"
    )
    gold_summary_df = audit.cve_summary(Gold(warehouse.stored))
    gold_summary_df = gold_summary_df.withColumnsRenamed(
        dict(title="gold_title", last_modified="gold_modified")
    )
    return (
        warehouse.read(SILVER)
        .join(initial_ids_df, "cve_id", "left")
        .join(gold_summary_df, "cve_id", "left")
        .selectExpr(
            "cve_id",
            "nvl2(record_id, if(was_given, 'updated', 'inserted'), 'unchanged') AS merge_action",
            *(
                "record_id",
                "title",
                "predicted_category",
                "last_modified",
                *gold_summary_df.columns[1:],
            ),
        )
    )


def _run_polling(spark: SparkSession, data_dir: str) -> Warehouse:
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(spark, data_dir, BRONZE, empty=[SILVER, *GOLD_TABLES])
    poll.follow_searches(
        snapshot.stream(SITE_PAGES), lambda: snapshot.read(SITE_PAGES), warehouse
    ).awaitTermination()
    return warehouse
