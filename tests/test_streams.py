"""Test that streaming results match a single-batch run across micro-batch boundaries, failures and replays."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cvelake import schemas
from cvelake.plans.gold import Gold
from cvelake.queries.expected import load_expected_sql
from cvelake.queries.inputs import SNAPSHOT_DAY
from cvelake.sources.backups import read_backup
from cvelake.sources.snapshot import Snapshot
from cvelake.sources.warehouse import Warehouse
from cvelake.streaming import alerts, batches, poll, records, silver
from tests.compare import assert_same_rows, run_sql, collect_sorted_values
from tests.tables import create_df, add_record_metadata, read_rows, record, write_rows


@dataclass
class MicroBatchFeeder:
    """Feed a table to a stream in three micro-batches, ordered by its first column."""

    snapshot: Snapshot
    spec: schemas.TableSpec
    deliver: Callable[[int], None]

    def run(self, start, warehouse, *batch_indices):
        for batch_index in batch_indices:
            self.deliver(batch_index)
        start(
            self.snapshot.stream(self.spec, files_per_batch=1), warehouse=warehouse
        ).awaitTermination()


@pytest.fixture
def feed(spark, odd_snapshot, tmp_path):
    def create_feeder(spec):
        rows = sorted(
            read_rows(odd_snapshot, spec), key=lambda row: next(iter(row.values()))
        )
        landing_dir = tmp_path / "landing"

        def write_batch(index):
            write_rows(
                landing_dir,
                spec,
                rows[index * len(rows) // 3 : (index + 1) * len(rows) // 3],
            )

        return MicroBatchFeeder(Snapshot(spark, str(landing_dir)), spec, write_batch)

    return create_feeder


@pytest.fixture
def stop_after_batch(monkeypatch):
    """Return a callable that makes the next micro-batch fail after its writes but before Spark commits it."""
    pending_errors = []

    def start_with_failure_injection(stream, warehouse, name, handler, *args, **kwargs):
        def process_then_fail(batch_df, tag):
            handler(batch_df, tag)
            if pending_errors:
                raise pending_errors.pop()

        return batches.follow(
            stream, warehouse, name, process_then_fail, *args, **kwargs
        )

    for module in (alerts, poll, records, silver):
        monkeypatch.setattr(module, "follow", start_with_failure_injection)
    return lambda: pending_errors.append(InterruptedError("stopped after the batch"))


@pytest.fixture
def run_with_stops(stop_before, stop_after_batch):
    def run(feeder, start, warehouse, last_table):
        """Run the second and third micro-batches, failing the second twice before it succeeds."""
        stop_before(last_table)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            feeder.run(start, warehouse, 1)
        stop_after_batch()
        with pytest.raises(StreamingQueryException, match="stopped after"):
            feeder.run(start, warehouse)
        feeder.run(start, warehouse, 2)

    return run


STREAM_CASES = {
    "stream_records_to_silver": (
        records.ingest,
        schemas.SCRAPED_RECORDS,
        schemas.SILVER,
        [],
    ),
    "stream_drop_repeats": (
        records.drop_repeats,
        schemas.SCRAPED_RECORDS,
        schemas.DAILY_SIGHTINGS,
        [],
    ),
    "stream_latest_revision": (
        records.keep_latest_revisions,
        schemas.SCRAPED_RECORDS,
        schemas.LATEST_REVISIONS,
        [],
    ),
    "stream_ingest_counters": (
        records.count_ingest,
        schemas.SCRAPED_RECORDS,
        schemas.INGEST_COUNTERS,
        [schemas.BRONZE],
    ),
    "stream_publication_trends": (
        silver.track_publications,
        schemas.SILVER,
        schemas.PUBLICATION_TRENDS,
        [],
    ),
    "stream_critical_alerts": (
        partial(alerts.alert_vendors, today=SNAPSHOT_DAY),
        schemas.FACTS,
        schemas.CRITICAL_ALERTS,
        schemas.GOLD_TABLES,
    ),
}


@pytest.mark.parametrize("name", STREAM_CASES)
def test_failures_and_batch_boundaries_do_not_affect_results(
    spark, odd_snapshot, tmp_path, feed, run_with_stops, name
):
    start, source_spec, target_spec, copied_specs = STREAM_CASES[name]
    feeder = feed(source_spec)
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), odd_snapshot, copied_specs
    ).create()
    feeder.run(start, warehouse, 0)
    run_with_stops(feeder, start, warehouse, target_spec)
    expected = run_sql(odd_snapshot, load_expected_sql(name))
    assert expected.num_rows
    assert_same_rows(
        warehouse.read(target_spec).select(expected.column_names), expected.to_pylist()
    )


def test_vendor_ids_are_stable_and_totals_match_full_rebuild(
    odd_snapshot, warehouse, feed, run_with_stops
):
    feeder = feed(schemas.SILVER)
    feeder.run(silver.grow_vendor_totals, warehouse, 0)
    initial_ids = collect_sorted_values(
        warehouse.read(schemas.VENDOR_TOTALS), "vendor_key", "vendor_id"
    )
    run_with_stops(feeder, silver.grow_vendor_totals, warehouse, schemas.VENDOR_TOTALS)
    vendors_df = warehouse.read(schemas.VENDOR_TOTALS)
    assert set(initial_ids) <= set(
        collect_sorted_values(vendors_df, "vendor_key", "vendor_id")
    )
    assert collect_sorted_values(vendors_df, "vendor_id") == list(
        range(1, vendors_df.count() + 1)
    )
    select_list = "lower(vendor_name) AS vendor_key, * EXCLUDE (vendor_id, vendor_name)"
    rebuild_sql = f"SELECT {select_list} FROM ({load_expected_sql('build_dim_vendor')})"
    assert_same_rows(
        vendors_df.drop("vendor_id"), run_sql(odd_snapshot, rebuild_sql).to_pylist()
    )


def test_incremental_polling_matches_single_batch_gold(
    spark, odd_snapshot, tmp_path, feed, run_with_stops
):
    source_snapshot = Snapshot(spark, odd_snapshot)
    start = partial(
        poll.follow_searches,
        stored_pages=lambda: source_snapshot.read(schemas.SITE_PAGES),
    )
    single_batch, multi_batch = (
        Warehouse(spark, str(tmp_path / name), odd_snapshot, [schemas.BRONZE]).create()
        for name in "ab"
    )
    start(
        source_snapshot.stream(schemas.SITE_PAGES), warehouse=single_batch
    ).awaitTermination()
    feeder = feed(schemas.SITE_PAGES)
    feeder.run(start, multi_batch, 0)
    initial_catalog_df = Gold(multi_batch.read).catalog
    run_with_stops(feeder, start, multi_batch, schemas.BRIDGE)

    def get_comparable_dfs(gold):
        return (
            gold.cves.select("cve_id", "title"),
            gold.links(gold.cves).selectExpr(
                "cve_id", "lower(vendor_name)", "lower(product_name)"
            ),
            gold.read(schemas.DIM_VENDOR).selectExpr(
                "lower(vendor_name)", *schemas.DIM_VENDOR.optional
            ),
            gold.read(schemas.DIM_PRODUCTS).selectExpr(
                "lower(product_name)", *schemas.DIM_PRODUCTS.optional
            ),
            gold.read(schemas.POLL_LOG),
            gold.read(schemas.FAILED_URLS),
            gold.facts.join(gold.sources, "source_id").select(
                "cve_id", "source_name", "cvss_vector"
            ),
        )

    for actual_df, expected_df in zip(
        get_comparable_dfs(Gold(multi_batch.read)),
        get_comparable_dfs(Gold(single_batch.read)),
    ):
        assert_same_rows(actual_df, expected_df)
    assert initial_catalog_df.exceptAll(Gold(multi_batch.read).catalog).isEmpty()
    runs = multi_batch.read(schemas.JOB_RUNS).orderBy("started_at").collect()
    assert [run.succeeded for run in runs] == [True, False, True, True, True]
    backup_counts = [
        read_backup(spark, str(backup)).count()
        for backup in sorted((tmp_path / "b" / "backups").iterdir())
    ]
    assert backup_counts == [
        runs[index].counters["bronze_received"] for index in (0, 1, 4)
    ]


def test_duplicate_search_page_extracts_and_loads_nothing(
    spark, odd_snapshot, warehouse, tmp_path
):
    source_snapshot = Snapshot(spark, odd_snapshot)
    landing_snapshot = Snapshot(spark, str(tmp_path / "landing"))
    search_pages = [
        row
        for row in read_rows(odd_snapshot, schemas.SITE_PAGES)
        if row["page_kind"] == "search"
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_per_run = []
    for id_offset in (0, 10**6):
        fetched_pages = [
            row | dict(fetch_id=row["fetch_id"] + id_offset) for row in search_pages
        ]
        write_rows(tmp_path / "landing", schemas.SITE_PAGES, fetched_pages)
        stream_df = landing_snapshot.stream(schemas.SITE_PAGES)
        poll.follow_searches(
            stream_df, lambda: source_snapshot.read(schemas.SITE_PAGES), warehouse
        ).awaitTermination()
        layer_paths = (
            Path(warehouse.root, name).rglob("*")
            for name in ("bronze", "silver", "gold", "backups")
        )
        paths_per_run.append({*checkpoint_dir.glob("cvelake-*")}.union(*layer_paths))
    first_counters, second_counters = (
        run.counters
        for run in warehouse.read(schemas.JOB_RUNS).orderBy("started_at").collect()
    )
    assert (
        paths_per_run[0] == paths_per_run[1]
        and first_counters["search_scraped"] > 0 == second_counters["search_scraped"]
    )
    assert (
        warehouse.read(schemas.FAILED_URLS).count()
        == 2 * second_counters["search_failed"]
        > 0
    )


def test_reports_out_of_order_batch(spark, warehouse, tmp_path, caplog):
    for row in reversed(add_record_metadata(record("A"), record("A"))):
        write_rows(tmp_path, schemas.SCRAPED_RECORDS, [row])
    stream_df = Snapshot(spark, str(tmp_path)).stream(
        schemas.SCRAPED_RECORDS, files_per_batch=1
    )
    records.drop_repeats(stream_df, warehouse).awaitTermination()
    assert collect_sorted_values(
        warehouse.read(schemas.BATCH_RANGES), "lowest_id", "out_of_order"
    ) == [(1, True), (2, False)]
    assert "goes back behind record_id 2" in caplog.text


def test_updates_timestamp_only_for_changed_revisions(spark, warehouse, tmp_path):
    first_a, first_b, newer_a, older_b = add_record_metadata(
        record("A"),
        record("B"),
        record("A", last_modified="2025-01-01"),
        record("B", last_modified="2020-01-01"),
    )
    timestamps = []
    for rows in ([first_a, first_b], [newer_a, older_b, first_b]):
        write_rows(tmp_path, schemas.SCRAPED_RECORDS, rows)
        stream_df = Snapshot(spark, str(tmp_path)).stream(schemas.SCRAPED_RECORDS)
        records.keep_latest_revisions(stream_df, warehouse).awaitTermination()
        timestamps.append(
            dict(
                collect_sorted_values(
                    warehouse.read(schemas.LATEST_REVISIONS), "cve_id", "updated_at"
                )
            )
        )
    assert (
        timestamps[1]["A"] > timestamps[0]["A"]
        and timestamps[1]["B"] == timestamps[0]["B"]
    )


def test_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    first_a, duplicate_a, first_b = add_record_metadata(
        record("A"), record("A"), record("B")
    )
    write_rows(tmp_path / "landing", schemas.SCRAPED_RECORDS, [first_a])
    snapshot = Snapshot(spark, str(tmp_path / "landing"))
    query = records.drop_repeats(
        snapshot.stream(schemas.SCRAPED_RECORDS), warehouse, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        new_records_df = create_df(
            spark, schemas.SCRAPED_RECORDS, [duplicate_a, first_b]
        )
        new_records_df.write.mode("append").parquet(
            snapshot.path_of(schemas.SCRAPED_RECORDS)
        )
        # Wait twice: the first call may return after a directory listing that started before the files were written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_values(
        warehouse.read(schemas.DAILY_SIGHTINGS), "cve_id", "record_id"
    ) == [("A", 1), ("B", 3)]
