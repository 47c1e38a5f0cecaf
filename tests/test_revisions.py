"""Tests for copy-on-write table revisions, the streaming job that applies them, and incremental view refresh."""

import re
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from cvelake import schemas
from cvelake.errors import ConflictError
from cvelake.jobs.gold import add_to_gold, load_gold, replace_cves
from cvelake.jobs.publish import get_default_catalog
from cvelake.jobs.view_refresh import refresh_views
from cvelake.operators.sizing import MIN_BUCKETS
from cvelake.operators.staging import stage_table
from cvelake.plans import audit
from cvelake.plans.gold import Gold
from cvelake.reports.mergeable import INCREMENTAL_VIEWS
from cvelake.reports.scope import Scope
from cvelake.reports.views import GOLD_VIEWS
from cvelake.schemas import SILVER
from cvelake.sources.snapshot import Snapshot
from cvelake.sources.warehouse import Warehouse
from cvelake.streaming.replay import replay
from cvelake.streaming.revisions import apply_revisions
from tests.compare import assert_same_table, collect_sorted_values
from tests.odd_tables import PRIMARY_SOURCE
from tests.tables import (
    make_silver_row,
    create_df,
    add_record_metadata,
    make_rating,
    record,
    write_rows,
)

EDITIONS = schemas.TableSpec("reports", "editions", {})


def create_titled_cves_df(spark, start, end, title):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "'CVE-' || id AS cve_id", f"'{title}' AS title"
    )


def get_plan_operators(df, capsys):
    df.explain()
    return re.findall(r"(?m)^[ :+*()\d-]*([A-Z]\w+)", capsys.readouterr().out)


def assert_views_match_full_rebuild(warehouse):
    scope = Scope(Gold(warehouse.stored), date(2025, 1, 1)).with_staged_mix()
    for name in INCREMENTAL_VIEWS:
        assert_same_table(
            get_default_catalog(warehouse).read(name).toArrow(),
            GOLD_VIEWS[name](scope).toArrow(),
        )


def test_single_row_revisions_rewrite_one_bucket_and_keep_read_plan_unchanged(
    spark, warehouse, capsys
):
    table = warehouse[SILVER]
    table.replace(create_titled_cves_df(spark, 0, 500, "old"))
    table.revise(create_titled_cves_df(spark, 0, 1, "new")).publish()
    initial_operators = get_plan_operators(table.read(), capsys)
    for i in range(1, 40):
        files_before = set(table.read().inputFiles())
        table.revise(create_titled_cves_df(spark, i, i + 1, "new")).publish()
        assert len(files_before - set(table.read().inputFiles())) == 1
    assert (
        get_plan_operators(table.read(), capsys)
        == initial_operators
        == ["ColumnarToRow", "FileScan"]
    )
    assert len(table.read().inputFiles()) == MIN_BUCKETS
    assert collect_sorted_values(table.read().groupBy("title").count()) == [
        ("new", 40),
        ("old", 460),
    ]


def test_bucket_count_grows_with_table_and_emptied_buckets_stay_empty(
    spark, warehouse, settings, no_broadcast
):
    table = warehouse[SILVER]
    table.revise(create_titled_cves_df(spark, 0, 300, "old")).publish()
    settings({"spark.sql.files.maxPartitionBytes": "600"})
    table.revise(create_titled_cves_df(spark, 299, 301, "new")).publish()
    settings({"spark.sql.files.maxPartitionBytes": "128m"})
    assert (
        len(table.read().inputFiles()) > 3 * MIN_BUCKETS and table.read().count() == 301
    )
    table.revise(
        create_titled_cves_df(spark, 0, 0, "none"),
        ids=create_titled_cves_df(spark, 1, 301, "gone"),
    ).publish()
    assert collect_sorted_values(table.read(), "cve_id") == ["CVE-0"]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "4k"])
def test_bulk_revision_does_not_shuffle_existing_rows_and_writes_new_rows_once(
    spark, warehouse, settings, broadcast_bytes
):
    # The lower broadcast threshold fits the ten replaced IDs, but not all IDs in the revision.
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    table = warehouse[SILVER]
    table.replace(create_titled_cves_df(spark, 0, 2000, "first"))
    table.append(create_titled_cves_df(spark, 2000, 4000, "second"))
    changes = table.revise(create_titled_cves_df(spark, 3990, 9000, "new")).publish()
    file_counts_df = (
        table.read()
        .selectExpr("title", "input_file_name() AS file")
        .groupBy("file", "title")
        .count()
    )
    assert collect_sorted_values(file_counts_df, "title", "count") == [
        ("first", 2000),
        ("new", 5010),
        ("second", 1990),
    ]
    assert len(set(collect_sorted_values(file_counts_df, "file"))) == 3
    assert set(changes.rows.inputFiles()) < set(table.read().inputFiles())


def test_mixed_bulk_and_small_revisions_keep_file_count_bounded(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "2")
    table = Warehouse(session, str(tmp_path)).create()[SILVER]
    table.revise(create_titled_cves_df(session, 0, 10, "small")).publish()
    table.append(create_titled_cves_df(session, 10, 20, "added"))
    for start in range(15, 6000, 1000):
        table.revise(
            create_titled_cves_df(session, start, start + 1500, "bulk")
        ).publish()
        assert len(table.read().inputFiles()) <= 4
    assert get_plan_operators(table.read(), capsys) == ["ColumnarToRow", "FileScan"]
    for i in (15, 16):
        files_before = set(table.read().inputFiles())
        table.revise(create_titled_cves_df(session, i, i + 1, "small")).publish()
    assert (
        len(files_before) == MIN_BUCKETS
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert collect_sorted_values(table.read().groupBy("title").count()) == [
        ("added", 5),
        ("bulk", 6498),
        ("small", 12),
    ]


def test_bulk_revision_deletes_all_matching_rows_and_keeps_null_keys(
    spark, warehouse, no_broadcast
):
    table = warehouse[schemas.BRIDGE]
    cve_id_expr = (
        "CASE WHEN id >= 3000 THEN 'CVE-7' WHEN id > 1 THEN 'CVE-' || id END AS cve_id"
    )
    links_df = table.replace(
        spark.range(6000).selectExpr("id AS bridge_id", cve_id_expr)
    ).rows
    table.revise(
        links_df.filter("bridge_id = 7"), ids=links_df.filter("bridge_id != 2")
    ).publish()
    assert collect_sorted_values(table.read(), "bridge_id", "cve_id") == [
        (0, None),
        (1, None),
        (2, "CVE-2"),
        (7, "CVE-7"),
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
@pytest.mark.parametrize("revised_keys", [3, 2000])
def test_revision_counts_removed_rows(
    spark, warehouse, settings, broadcast_bytes, revised_keys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    table = warehouse[schemas.BRIDGE]

    def create_links_df(start):
        return create_titled_cves_df(spark, start, start + revised_keys, "").selectExpr(
            "1 AS bridge_id", "cve_id"
        )

    null_key_df = spark.sql("SELECT 1 AS bridge_id, string(NULL) AS cve_id")
    duplicated_df = create_links_df(0).union(create_links_df(0))
    assert table.revise(duplicated_df).publish().removed == 0
    assert (
        table.revise(duplicated_df.filter("false"), ids=duplicated_df).publish().removed
        == 2 * revised_keys
    )
    table.append(duplicated_df.union(null_key_df))
    assert table.revise(
        create_links_df(1).union(create_links_df(1)).union(null_key_df)
    ).publish().removed == 2 * (revised_keys - 1)
    assert table.revise(create_links_df(5000)).publish().removed == 0
    assert table.revise(duplicated_df.filter("false")).removed == 0


def test_replace_cves_scans_bridge_once_apart_from_rewrite(
    spark, warehouse, monkeypatch
):
    add_to_gold(
        warehouse,
        create_df(
            spark,
            SILVER,
            [
                make_silver_row("a", ("Acme", "Hub"), ("Acme", "Cam")),
                make_silver_row("b"),
            ],
        ),
    )
    orphan_links = [
        dict(bridge_id=70, cve_id=None, product_id=40),
        dict(bridge_id=None, cve_id="a", product_id=None),
    ]
    warehouse[schemas.BRIDGE].append(create_df(spark, schemas.BRIDGE, orphan_links))
    bridge_files = set(warehouse.stored(schemas.BRIDGE).inputFiles())
    scan_flags = []
    original_collect = type(spark.range(0)).collect

    def collect_spy(df):
        scan_flags.append(bool(bridge_files & set(df.inputFiles())))
        return original_collect(df)

    monkeypatch.setattr(type(spark.range(0)), "collect", collect_spy)
    counters = replace_cves(
        warehouse,
        stage_table(create_df(spark, SILVER, [make_silver_row("a", ("Zeta", "Hub"))])),
    )
    assert sum(scan_flags) == 1
    removed_counts = {
        name.removesuffix("_removed"): count
        for name, count in counters.items()
        if name.endswith("_removed")
    }
    assert removed_counts == dict(
        cvss_v2=0, cvss_v3=1, cvss_v4=0, cvss_other=0, bridge_cve_products=3
    )
    link = warehouse.stored(schemas.BRIDGE).filter("cve_id = 'a'").first()
    assert link.product_id == 41 and link.bridge_id > 70


def test_empty_and_fully_rejected_batches_are_logged(spark, warehouse, tmp_path):
    for batch in ([], add_record_metadata(record(None), record(" "))):
        write_rows(tmp_path / "landing", schemas.SCRAPED_RECORDS, batch)
    stream_df = Snapshot(spark, str(tmp_path / "landing")).stream(
        schemas.SCRAPED_RECORDS, files_per_batch=1
    )
    apply_revisions(stream_df, warehouse).awaitTermination()
    assert collect_sorted_values(
        warehouse.read(schemas.REVISION_LOG), "received", "rejected", "outdated"
    ) == [(0, 0, 0), (2, 2, 0)]


def test_revision_conflicts_with_concurrent_append(spark, warehouse):
    pending_revision = warehouse[SILVER].revise(
        create_titled_cves_df(spark, 0, 1, "slow")
    )
    warehouse[SILVER].append(create_titled_cves_df(spark, 1, 2, "quick"))
    with pytest.raises(ConflictError):
        pending_revision.publish()
    assert collect_sorted_values(warehouse.read(SILVER), "title") == ["quick"]


def test_small_dimension_loads_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("cvelake.jobs.gold.MOST_DIMENSION_LOADS", 1)
    for vendor in ("Acme", "Zeta"):
        replace_cves(
            warehouse,
            stage_table(
                create_df(spark, SILVER, [make_silver_row("a", (vendor, "Hub"))])
            ),
        )
    assert len(warehouse[schemas.DIM_VENDOR].folder.current()) == 1
    assert collect_sorted_values(
        Gold(warehouse.stored).catalog, "product_id", "vendor_name"
    ) == [(1, "Acme"), (2, "Zeta")]


def test_streamed_revisions_apply_exactly_once_despite_failures_between_table_writes(
    spark, warehouse, tmp_path, stop_before
):
    initial_rows = [
        make_silver_row("a", ("Acme", "Hub"), predicted_category="Guess"),
        make_silver_row("b", ("Acme", "Hub")),
    ]
    warehouse[SILVER].replace(create_df(spark, SILVER, initial_rows))
    load_gold(warehouse)
    newer_fields = dict(
        last_modified="2024-08-01", ratings=[make_rating("new@b.example")] * 2
    )
    rows = add_record_metadata(
        *(
            record("a", ("ACME", "Cam"), title="wins", **newer_fields),
            record("a", title="tie", **newer_fields),
            record("b"),
        ),
        *(
            record(" "),
            record("c", ("Zeta", "Hub")),
            record("a", title="tie", **newer_fields),
            record("c", **newer_fields),
        ),
    )
    for batch in (rows[:5] + rows[:1], rows[5:]):
        write_rows(tmp_path / "landing", schemas.SCRAPED_RECORDS, batch)
    stream_df = Snapshot(spark, str(tmp_path / "landing")).stream(
        schemas.SCRAPED_RECORDS, files_per_batch=1
    )
    for failing_spec in (schemas.BRIDGE, schemas.REVISION_LOG):
        stop_before(failing_spec)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            apply_revisions(stream_df, warehouse).awaitTermination()
    apply_revisions(stream_df, warehouse).awaitTermination()

    silver_df = warehouse.read(SILVER).selectExpr(
        "cve_id", "record_id", "predicted_category", "updated_at IS NOT NULL"
    )
    assert collect_sorted_values(silver_df) == [
        ("a", 1, "Guess", True),
        ("b", None, None, False),
        ("c", 7, None, True),
    ]
    gold = Gold(warehouse.stored)
    summary_rows = collect_sorted_values(
        audit.cve_summary(gold), "title", "fact_count", "bridge_count"
    )
    assert summary_rows == [("Flaw b", 1, 1), ("Flaw c", 2, 0), ("wins", 2, 1)]
    assert collect_sorted_values(
        gold.links(gold.cves), "cve_id", "vendor_id", "product_id"
    ) == [("a", 1, 2), ("b", 1, 1)]
    batch_metrics = collect_sorted_values(
        warehouse.read(schemas.REVISION_LOG),
        "received",
        "rejected",
        "outdated",
        "inserted",
        "updated",
    )
    assert batch_metrics == [(2, 0, 1, 0, 1), (6, 1, 3, 1, 1)]


def test_single_file_micro_batch_is_read_by_multiple_tasks(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "2m"})
    df = spark.range(80_000, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 512) AS text"
    )
    task_counts = []

    def count_tasks(batch_df, _):
        task_counts.append(
            batch_df.selectExpr("spark_partition_id()").distinct().count()
        )

    def start_query(stream_df):
        writer = stream_df.writeStream.foreachBatch(count_tasks).trigger(
            availableNow=True
        )
        return writer.start(checkpointLocation=str(tmp_path / "progress"))

    replay(df, "id", 1, str(tmp_path / "deliveries"), start_query)
    assert len(task_counts) == 1 and task_counts[0] >= 4


def test_incremental_refresh_matches_full_rebuild(spark, odd_snapshot, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), odd_snapshot)
    assert refresh_views(warehouse, get_default_catalog(warehouse)).counters["rebuilt"]
    load_gold(warehouse, "revise")
    load_gold(warehouse, "insert_only")
    assert not refresh_views(warehouse, get_default_catalog(warehouse)).counters[
        "rebuilt"
    ]
    assert_views_match_full_rebuild(warehouse)


def test_refresh_updates_only_changed_groups_and_publishes_views_atomically(
    spark, warehouse, stop_before
):
    def make_cve(cve_id, vendor, year, month, score):
        ratings = [make_rating(PRIMARY_SOURCE, score=score)]
        return make_silver_row(
            cve_id,
            (vendor, "Hub"),
            published_date=datetime(year, month, 1),
            ratings=ratings,
        )

    initial_rows = [
        make_cve("a", "Acme", 2020, 1, "5"),
        make_cve("b", "Acme", 2020, 6, "9"),
        make_cve("c", "Gone", 2021, 1, "1"),
    ]
    add_to_gold(
        warehouse,
        create_df(spark, SILVER, [*initial_rows, make_cve("d", "Calm", 2015, 1, "2")]),
    )
    catalog = get_default_catalog(warehouse)
    reader_session = spark.newSession()
    refresh_views(warehouse, catalog)
    for statement in [
        "CREATE DATABASE refreshed",
        "USE refreshed",
        *catalog.statements(),
    ]:
        reader_session.sql(statement)
    replace_cves(
        warehouse,
        stage_table(
            create_df(
                spark,
                SILVER,
                [make_cve(cve_id, "New", 2022, 1, "3") for cve_id in "bc"],
            )
        ),
    )
    stop_before(EDITIONS)
    with pytest.raises(InterruptedError):
        refresh_views(warehouse, catalog)
    assert collect_sorted_values(catalog.read("bi_cves_by_year"), "cve_year") == [
        2015,
        2020,
        2021,
    ]

    counters = refresh_views(warehouse, catalog).counters
    assert [counters[f"{name}_changed_groups"] for name in INCREMENTAL_VIEWS] == [
        3,
        3,
        3,
    ]
    assert [counters[f"{name}_rescanned_groups"] for name in INCREMENTAL_VIEWS] == [
        1,
        0,
        1,
    ]
    assert_views_match_full_rebuild(warehouse)
    assert collect_sorted_values(
        reader_session.table("bi_vendor_risk"), "vendor_name"
    ) == ["Acme", "Calm", "Gone"]
    for statement in catalog.statements():
        reader_session.sql(statement)
    assert collect_sorted_values(
        reader_session.table("bi_vendor_risk"), "vendor_name"
    ) == ["Acme", "Calm", "New"]

    locations = catalog.locations()
    assert (
        refresh_views(warehouse, catalog).counters == dict(rebuilt=0)
        and catalog.locations() == locations
    )
    warehouse[schemas.BRIDGE].replace(
        warehouse.stored(schemas.BRIDGE).filter("cve_id = 'a'")
    )
    assert refresh_views(warehouse, catalog).counters["rebuilt"]
    assert collect_sorted_values(catalog.read("bi_vendor_risk"), "vendor_name") == [
        "Acme"
    ]


def test_views_share_bridge_table_scans(spark, warehouse, written_from):
    def make_cve(cve_id, score):
        return make_silver_row(
            cve_id, ("Acme", "Hub"), ratings=[make_rating(PRIMARY_SOURCE, score=score)]
        )

    add_to_gold(
        warehouse, create_df(spark, SILVER, [make_cve("a", "5"), make_cve("b", "9")])
    )
    refresh_views(warehouse, get_default_catalog(warehouse))
    # One scan each for the link counts shared by both views, the monthly weights and the per-vendor partial aggregates.
    assert written_from(schemas.BRIDGE) == 3
    replace_cves(warehouse, stage_table(create_df(spark, SILVER, [make_cve("b", "1")])))
    scans_before = written_from(schemas.BRIDGE)
    assert (
        refresh_views(warehouse, get_default_catalog(warehouse)).counters[
            "bi_vendor_risk_rescanned_groups"
        ]
        == 1
    )
    # One scan each for the changed IDs, their old links, their new links, and the vendor whose max score was removed.
    assert written_from(schemas.BRIDGE) - scans_before == 4
    assert_views_match_full_rebuild(warehouse)


def test_link_counts_include_duplicate_join_matches_and_exclude_null_keys(
    spark, warehouse
):
    dates = dict(a=datetime(2010, 1, 1), early=datetime(2009, 12, 31, 23), undated=None)
    cves = [
        dict(cve_id=cve_id, published_date=dates.get(cve_id))
        for cve_id in ("a", "a", "early", "undated", None)
    ]
    links = [
        ("a", 1),
        ("a", 1),
        ("a", None),
        ("early", 1),
        ("undated", 1),
        (None, 1),
        ("unknown", 1),
    ]
    tables = {
        schemas.DIM_CVE: cves,
        schemas.DIM_VENDOR: [dict(vendor_id=7)],
        schemas.DIM_PRODUCTS: [dict(product_id=1, vendor_id=7)],
        schemas.BRIDGE: [
            dict(bridge_id=1, cve_id=cve_id, product_id=product_id)
            for cve_id, product_id in links
        ],
    }
    for spec, rows in tables.items():
        warehouse[spec].append(create_df(spark, spec, rows))
    catalog = get_default_catalog(warehouse)
    for added_links in (0, 1):
        refresh_views(warehouse, catalog)
        assert collect_sorted_values(catalog.read("bi_monthly_trends_reach")) == [
            (date(2010, 1, 1), 7, 1, 4 + 2 * added_links)
        ]
        assert collect_sorted_values(catalog.read("bi_vendor_risk_reach")) == [
            (7, 1, 6 + 2 * added_links)
        ]
        warehouse[schemas.BRIDGE].append(
            create_df(spark, schemas.BRIDGE, tables[schemas.BRIDGE][:1])
        )
