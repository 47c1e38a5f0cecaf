"""Tests for gold loads, the scheduled refresh and view publishing, using synthetic records."""

from datetime import date, datetime

import pytest

from cvelake.errors import NoDataError, SchemaError
from cvelake.jobs.adhoc import run_statement
from cvelake.jobs.gold import (
    add_to_gold,
    append_facts,
    extend_products,
    extend_sources,
    load_gold,
)
from cvelake.jobs.publish import publish_catalog, publish_views, read_view
from cvelake.jobs.refresh import refresh
from cvelake.jobs.yearly import read_gold_between, write_year_partitions
from cvelake.plans import audit
from cvelake.plans.gold import Gold
from cvelake.queries.expected import load_expected_sql, prepend_shared_ctes
from cvelake.reports.views import GOLD_VIEWS
from cvelake.schemas import (
    BRIDGE,
    BRONZE,
    DIM_CVE,
    DIM_PRODUCTS,
    DIM_SOURCE,
    DIM_VENDOR,
    FACTS,
    FAMILY_FACTS,
    GOLD_TABLES,
    JOB_RUNS,
    SCRAPED_RECORDS,
    SILVER,
)
from cvelake.sources.backups import read_backup
from cvelake.sources.catalog import Catalog
from cvelake.sources.snapshot import Snapshot
from cvelake.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_rows, run_sql, collect_sorted_values
from tests.tables import (
    make_silver_row,
    create_df,
    add_record_metadata,
    make_rating,
    record,
)

RUN_TIME = datetime(2025, 10, 17)


def silver(warehouse, *rows):
    return (
        warehouse[SILVER].replace(create_df(warehouse.spark, SILVER, list(rows))).rows
    )


def assert_key_constraints_hold(warehouse):
    gold = Gold(warehouse.read)
    orphan_checks_df = audit.check_integrity(gold).filter(
        "rule_name RLIKE '^(fact|link|product)_without'"
    )
    duplicate_checks_df = (
        audit.check_key_constraints(gold)
        .filter("rule_name NOT LIKE 'long%'")
        .drop("table_name")
    )
    assert (
        collect_rows(
            orphan_checks_df.union(duplicate_checks_df).filter("failing_rows > 0")
        )
        == []
    )


def test_full_rebuild_matches_expected_rows_and_is_idempotent(
    spark, odd_snapshot, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), odd_snapshot)
    counters = load_gold(warehouse, run_time=RUN_TIME).counters
    first_load = {spec: warehouse.stored(spec) for spec in GOLD_TABLES}
    actual_dfs = {
        "dim_cve": first_load[DIM_CVE],
        "dim_vendor": first_load[DIM_VENDOR],
        "dim_products": first_load[DIM_PRODUCTS],
    }
    actual_dfs |= {
        "dim_cvss_source": first_load[DIM_SOURCE],
        "cve_product_bridge": first_load[BRIDGE],
    }
    for family, spec in FAMILY_FACTS.items():
        actual_dfs[f"cvss_{family}_facts"] = first_load[spec].join(
            first_load[DIM_SOURCE], "source_id"
        )
    for name, df in actual_dfs.items():
        expected = run_sql(odd_snapshot, load_expected_sql(f"build_{name}"))
        common_columns = [
            column for column in expected.column_names if column in df.columns
        ]
        assert_same_rows(
            df.select(common_columns), expected.select(common_columns).to_pylist()
        )
    violation_count = run_sql(
        odd_snapshot, load_expected_sql("gold_constraint_violations")
    ).num_rows
    assert (
        sum(count for name, count in counters.items() if name.startswith("violating_"))
        == violation_count
    )
    assert_key_constraints_hold(warehouse)
    load_gold(warehouse, run_time=RUN_TIME)
    for spec in GOLD_TABLES:
        assert_same_rows(warehouse.stored(spec), first_load[spec])
        assert counters[f"{spec.name}_bytes"] > 0


def test_empty_silver_leaves_gold_unchanged(warehouse):
    silver(
        warehouse,
        make_silver_row("CVE-1", published_date=None),
        make_silver_row("CVE-2", ratings=[]),
    )
    row_counts = dict(
        collect_sorted_values(
            load_gold(warehouse, limit=1).rows, "table_name", "row_count"
        )
    )
    assert row_counts == {spec.name: int(spec is DIM_CVE) for spec in GOLD_TABLES}
    silver(warehouse)
    with pytest.raises(NoDataError):
        load_gold(warehouse)
    assert collect_sorted_values(warehouse.read(DIM_CVE), "cve_id") == ["CVE-2"]


def test_load_fails_when_gold_tables_are_missing(spark, tmp_path):
    with pytest.raises(
        SchemaError, match="dim_cve is missing.*bridge_cve_products is missing"
    ):
        load_gold(Warehouse(spark, str(tmp_path)).create([SILVER]))


@pytest.mark.parametrize(
    "stop", [DIM_PRODUCTS, FAMILY_FACTS["v3"], BRIDGE], ids=lambda spec: spec.name
)
def test_interrupted_merge_completes_on_retry_with_stable_surrogate_keys(
    warehouse, stop_before, stop
):
    add_to_gold(warehouse, silver(warehouse, make_silver_row("CVE-1", ("Zeta", "Hub"))))
    ratings_with_duplicate = [
        make_rating(),
        make_rating("new@b.example"),
        make_rating("new@b.example"),
    ]
    updated_row = make_silver_row(
        "CVE-1", ("ZETA", "hub"), ("zeta", "Cam"), ratings=ratings_with_duplicate
    )
    second_batch_df = silver(
        warehouse, make_silver_row("CVE-0", ("Acme", "Hub")), updated_row
    )
    stop_before(stop)
    with pytest.raises(InterruptedError):
        add_to_gold(warehouse, second_batch_df)
    row_counts = dict(
        collect_sorted_values(
            add_to_gold(warehouse, second_batch_df).rows, "table_name", "rows_after"
        )
    )
    assert [row_counts[spec.name] for spec in GOLD_TABLES] == [2, 2, 2, 3, 0, 4, 0, 3]
    assert collect_sorted_values(
        Gold(warehouse.read).catalog,
        "product_id",
        "vendor_id",
        "vendor_name",
        "product_name",
    ) == [
        (1, 1, "Zeta", "Hub"),
        (2, 2, "Acme", "Hub"),
        (3, 1, "Zeta", "Cam"),
    ]
    assert_key_constraints_hold(warehouse)


def test_dimension_totals_reflect_new_bridge_rows(warehouse):
    first_date = datetime(2020, 1, 1)
    last_date = datetime(2025, 1, 1)
    add_to_gold(
        warehouse,
        silver(
            warehouse,
            make_silver_row("CVE-1", ("Acme", "Hub"), published_date=first_date),
        ),
    )
    stored_rows = collect_rows(warehouse.stored(DIM_VENDOR))
    add_to_gold(
        warehouse,
        silver(
            warehouse,
            make_silver_row(
                "CVE-2", ("ACME", "Hub"), ("acme", "Cam"), published_date=last_date
            ),
        ),
    )
    agg_columns = ("total_cves", "first_cve_date", "last_cve_date")
    assert collect_sorted_values(
        warehouse.read(DIM_VENDOR), "total_products", *agg_columns
    ) == [(2, 3, first_date, last_date)]
    assert collect_sorted_values(
        warehouse.read(DIM_PRODUCTS), "product_id", *agg_columns
    ) == [(1, 2, first_date, last_date), (2, 1, last_date, last_date)]
    assert collect_sorted_values(
        run_statement(warehouse, "SELECT total_cves FROM dim_vendor", scope=None)
    ) == [(3,)]
    assert (
        collect_rows(warehouse.stored(DIM_VENDOR)) == stored_rows
        and stored_rows[0]["total_cves"] is None
    )


def test_interrupted_upsert_completes_on_retry_and_rerun_is_noop(
    warehouse, stop_before
):
    silver(
        warehouse,
        make_silver_row("CVE-1", ("Acme", "Hub"), ratings=[make_rating()] * 2),
        make_silver_row("CVE-2", ("Acme", "Hub")),
    )
    load_gold(warehouse)
    updated_row = make_silver_row(
        "CVE-1",
        ("acme", "Cam"),
        ratings=[make_rating("b@b.example", "CVSS 4.0")],
        last_modified=RUN_TIME,
    )
    silver(
        warehouse,
        updated_row,
        make_silver_row("CVE-2", ("Stale", "Copy")),
        make_silver_row("CVE-3", ("Zeta", "Hub")),
    )
    stop_before(DIM_CVE)
    with pytest.raises(InterruptedError):
        load_gold(warehouse, "revise")
    result = load_gold(warehouse, "revise")
    assert collect_sorted_values(
        result.rows, "cve_id", "merge_action", "fact_count", "bridge_count"
    ) == [
        ("CVE-1", "updated", 1, 1),
        ("CVE-2", "unchanged", 1, 1),
        ("CVE-3", "inserted", 1, 1),
    ]
    assert (
        result.counters["dim_cve_inserted"],
        result.counters["dim_cve_updated"],
    ) == (1, 1)
    assert collect_sorted_values(
        warehouse.read(DIM_PRODUCTS), "product_id", "vendor_id", "total_cves"
    ) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 2, 1),
    ]
    assert_key_constraints_hold(warehouse)
    published_loads = [warehouse[spec].folder.published() for spec in GOLD_TABLES]
    assert not any(load_gold(warehouse, "revise").counters.values())
    assert [
        warehouse[spec].folder.published() for spec in GOLD_TABLES
    ] == published_loads


def test_date_range_read_prunes_year_partitions(
    spark, odd_snapshot, warehouse, tmp_path
):
    snapshot = Snapshot(spark, odd_snapshot)
    start = datetime(2023, 10, 18)
    end = datetime(2025, 1, 1)
    for _ in range(2):
        write_year_partitions(warehouse, snapshot.read(SILVER), Gold(snapshot.read))
    for path in tmp_path.rglob("cve_year=*/*.parquet"):
        if path.parent.name not in ("cve_year=2023", "cve_year=2024"):
            path.write_bytes(b"deliberately corrupted, so that reading it would fail")
    in_range_df = snapshot.read(DIM_CVE).filter(
        f"published_date >= '{start}' AND published_date < '{end}'"
    )
    expected_df = snapshot.read(FACTS).join(in_range_df, "cve_id", "left_semi")
    assert expected_df.count()
    assert_same_rows(read_gold_between(warehouse, start, end).facts, expected_df)


def test_republished_catalog_is_queryable_from_another_session(
    spark, odd_snapshot, warehouse, tmp_path
):
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    other_session = spark.newSession()
    initial_stats_df = publish_catalog(
        catalog, Gold(warehouse.stored), RUN_TIME.date()
    ).rows
    assert collect_sorted_values(
        initial_stats_df.filter("linked_cves = 0"), "relation_name"
    ) == ["dim_products", "dim_vendor"]
    relation_stats = collect_rows(
        publish_catalog(
            catalog, Gold(Snapshot(spark, odd_snapshot).read), RUN_TIME.date()
        ).rows
    )

    ddl_statements = (tmp_path / "catalog" / "catalog.sql").read_text().splitlines()
    for statement in ["CREATE DATABASE published", "USE published", *ddl_statements]:
        other_session.sql(statement)
    version_patterns = dict(cvss_v2="2.0", cvss_v3="3.[01]", cvss_v4="4.0")
    family_queries = {
        name: f"FROM cvss_facts WHERE cvss_version ~ 'CVSS {version}'"
        for name, version in version_patterns.items()
    }
    link_count = run_sql(
        odd_snapshot, prepend_shared_ctes("SELECT * FROM links")
    ).num_rows
    assert (
        len(relation_stats)
        == sum(line.startswith("CREATE") for line in ddl_statements)
        == 24
    )
    for stats in relation_stats:
        name = stats["relation_name"]
        statement = (
            load_expected_sql(name)
            if stats["relation_kind"] == "view"
            else family_queries.get(name, f"FROM {name}")
        )
        assert (
            stats["row_count"]
            == other_session.table(name).count()
            == run_sql(odd_snapshot, statement).num_rows
        )
        assert stats["size_bytes"] > 0
        assert stats["linked_cves"] == (
            link_count if name in ("dim_vendor", "dim_products") else None
        )


def test_repeated_merge_inserts_no_rows(spark, odd_snapshot, tmp_path, caplog):
    warehouse = Warehouse(spark, str(tmp_path), odd_snapshot)
    load_gold(warehouse, "insert_only")
    assert set(
        collect_sorted_values(
            add_to_gold(warehouse, warehouse.read(SILVER), replace=True).rows,
            "inserted",
        )
    ) == {0}
    assert "request to replace it is ignored" in caplog.text


@pytest.mark.parametrize("job", [extend_sources, extend_products, append_facts])
def test_partial_loads_are_idempotent(spark, odd_snapshot, tmp_path, job):
    warehouse = Warehouse(spark, str(tmp_path), odd_snapshot)
    first_run, second_run = (
        job(warehouse, warehouse.read(SILVER)).counters for _ in range(2)
    )
    insert_counters = [name for name in first_run if name.endswith("inserted")]
    assert insert_counters and all(
        first_run[name] > 0 == second_run[name] for name in insert_counters
    )


def test_refresh_logs_failed_stage_and_can_be_retried(spark, warehouse, stop_before):
    records_df = create_df(
        spark,
        SCRAPED_RECORDS,
        add_record_metadata(
            record("CVE-1", ("Acme", "Hub")), record("CVE-2", ratings=[])
        ),
    )
    stop_before(SILVER)
    with pytest.raises(InterruptedError):
        refresh(warehouse, records_df, RUN_TIME)
    assert [warehouse.read(spec).count() for spec in (BRONZE, SILVER, DIM_CVE)] == [
        2,
        0,
        0,
    ]
    row_counts = dict(
        collect_sorted_values(
            refresh(warehouse, records_df, RUN_TIME).rows, "table_name", "row_count"
        )
    )
    assert [row_counts[spec.name] for spec in (BRONZE, SILVER, DIM_CVE, BRIDGE)] == [
        2,
        1,
        1,
        1,
    ]
    failed_run, retry_run = warehouse.read(JOB_RUNS).orderBy("started_at").collect()
    assert (
        not failed_run.succeeded
        and failed_run.counters["bronze_inserted"] == 2
        and "silver_loaded" not in failed_run.counters
    )
    assert failed_run.error == "InterruptedError: stopped before cve_cleaned"
    assert (
        retry_run.succeeded
        and retry_run.counters["bronze_inserted"] == 0
        and retry_run.counters["gold_dim_cve_rows"] == 1
    )
    assert (
        read_backup(spark, f"{warehouse.root}/backups/refresh-20251017-000000").count()
        == 2
    )


def test_views_are_replaced_atomically(warehouse, monkeypatch):
    silver(warehouse, make_silver_row("CVE-1", ratings=[make_rating("mine@a.example")]))
    load_gold(warehouse)
    gold = Gold(warehouse.read)
    publish_views(warehouse, gold, date(2024, 5, 2))
    counters = publish_views(
        warehouse, gold, date(2024, 5, 11), "mine@a.example"
    ).counters
    assert (counters["bi_cve_age"], counters["bi_vendor_risk"]) == (1, 0)
    monkeypatch.setitem(GOLD_VIEWS, "bi_cia_impact", lambda scope: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publish_views(warehouse, gold, date(2030, 1, 1))
    assert collect_sorted_values(
        read_view(warehouse, "bi_cve_age"), "days_since_published", "cvss_severity"
    ) == [(10, "HIGH")]
    assert collect_sorted_values(warehouse.read(JOB_RUNS), "succeeded") == [
        False,
        True,
        True,
    ]
