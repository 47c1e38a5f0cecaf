"""Tests for the query plan and partitioning properties that let jobs scale to large and skewed tables."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cvelake import schemas
from cvelake.operators.projection import with_timestamps
from cvelake.operators.sizing import (
    get_bytes_setting,
    shuffle_partitions,
    repartition_if_needed,
)
from cvelake.operators.staging import stage_table
from cvelake.plans.gold import Gold
from cvelake.plans.search import inverted_index
from cvelake.queries import discover_queries
from cvelake.reports import breakdowns, cves, headlines, trends, vendors
from cvelake.reports.scope import Scope
from cvelake.reports.views import GOLD_VIEWS
from cvelake.sources.snapshot import Snapshot
from tests.compare import assert_same_rows, collect_sorted_values
from tests.tables import create_df

SHUFFLE_FREE_JOBS = [
    "parse_record_dates",
    "build_dim_cve",
    "build_cvss_v3_facts",
    "cvss_vector_metrics",
    "gold_constraint_violations",
    "description_keyword_search",
    "page_cvss_entries",
    "silver_missing_cvss",
]


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", GOLD_VIEWS)
def test_views_use_equi_joins_and_no_python_udfs(
    spark, small_snapshot, no_broadcast, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, small_snapshot))
    assert not re.search("Cartesian|NestedLoop|Window|Python|collect_", plan)
    assert all(
        "LocalTableScan [_hot" in child_node
        for child_node in re.findall("BroadcastExchange.*\n(.*)", plan)
    )


def test_vendor_risk_scans_large_tables_once(
    spark, small_snapshot, no_broadcast, plan_of
):
    plan = plan_of(discover_queries()["bi_vendor_risk"](spark, small_snapshot))
    assert [
        len(re.findall(f"FileScan.*/{name}", plan))
        for name in ("bridge_", "cvss_facts", "dim_cve")
    ] == [1, 1, 1]


def test_monthly_trends_scans_and_shuffles_bridge_once(
    spark, small_snapshot, no_broadcast, settings, plan_of
):
    settings({"spark.sql.adaptive.enabled": "false"})
    plan = plan_of(discover_queries()["bi_monthly_trends"](spark, small_snapshot))
    assert [
        len(re.findall(f"FileScan.*/{name}", plan))
        for name in ("bridge_", "cvss_facts")
    ] == [1, 1]


def test_heatmap_skips_parquet_pages_of_older_years(
    spark, warehouse, settings, plan_of
):
    settings({"spark.sql.adaptive.enabled": "false"})
    published_expr = (
        "make_timestamp_ntz(2006 + id % 20, 1 + id % 11, 1, 0, 0, 0) AS published_date"
    )
    df = spark.range(0, 60_000, 1, 1).selectExpr(
        "string(id) AS cve_id", published_expr, "2006 + id % 20 AS cve_year"
    )
    warehouse[schemas.DIM_CVE].replace(df)
    warehouse[schemas.DIM_CVE].append(
        df.filter("cve_id = '19'").selectExpr("'no year' AS cve_id", "published_date")
    )
    gold = Gold(warehouse.stored)

    heatmap_df = trends.weekly_heatmap(Scope(gold, date(2025, 6, 1)))
    assert "GreaterThanOrEqual(cve_year,2023)" in plan_of(heatmap_df)
    assert (
        sum(collect_sorted_values(heatmap_df, "total_cves"))
        == 1 + df.filter("published_date >= '2023-06-01'").count()
    )

    recent_df = gold.skipping_years_before(2023).cves
    assert len(recent_df.collect()) == 9001
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 12_000


def test_partitioned_staged_table_preserves_columns_and_prunes_partitions(
    spark, plan_of
):
    df = spark.range(9).selectExpr("concat('v', id % 3) AS family", "id")
    staged_df = stage_table(df, partition_by="family")
    assert staged_df.columns == df.columns
    assert_same_rows(staged_df, df)
    assert re.search(
        r"PartitionFilters: \[.*= v2", plan_of(staged_df.filter("family = 'v2'"))
    )
    assert (
        stage_table(df.filter("id < 0"), partition_by="family")
        .filter("family = 'v2'")
        .collect()
        == []
    )


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("77", 77), ("5b", 5), ("64k", 64 << 10), ("10MB", 10 << 20)],
)
def test_get_bytes_setting_parses_spark_size_strings(spark, settings, text, size):
    settings({"spark.sql.autoBroadcastJoinThreshold": text})
    assert (
        get_bytes_setting(spark.range(1), "spark.sql.autoBroadcastJoinThreshold")
        == size
    )


def test_initial_partition_num_applies_only_with_aqe_coalescing(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "50")
    assert shuffle_partitions(session.range(1)) == 50
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert shuffle_partitions(session.range(1)) == 8


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_cve_with_high_join_fanout_does_not_skew_partitions(
    spark, settings, broadcast_bytes
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
            "spark.sql.shuffle.partitions": "24",
        }
    )
    cve_id_template = "if(id < {}, 'hot', string(id)) AS cve_id"
    version_expr = "array('CVSS 2.0', 'CVSS 3.1', 'CVSS 4.0')[int(id % 3)]"
    tables = {
        schemas.DIM_CVE: spark.range(5000).selectExpr(cve_id_template.format(1)),
        schemas.DIM_SOURCE: spark.sql("SELECT 1 AS source_id, 'lab' AS source_name"),
        schemas.DIM_VENDOR: spark.sql("SELECT 1 AS vendor_id, 'Acme' AS vendor_name"),
        schemas.DIM_PRODUCTS: spark.sql("SELECT 1 AS product_id, 1 AS vendor_id"),
        schemas.FACTS: spark.range(13_000).selectExpr(
            "id AS fact_id",
            cve_id_template.format(120),
            "1 AS source_id",
            f"{version_expr} AS cvss_version",
        ),
    }

    def make_gold(num_hot_links):
        links_df = spark.range(num_hot_links + 999).selectExpr(
            "id AS bridge_id", cve_id_template.format(num_hot_links), "1 AS product_id"
        )
        return Gold(lambda spec: spec.conform(tables.get(spec, links_df)))

    scope = Scope(make_gold(3), date(2025, 1, 1), "lab")
    reports = (
        cves.complete(scope),
        cves.with_products(scope),
        vendors.find_ratings_by_vendor_name(make_gold(200), "acme"),
    )
    for report_df, expected_count in zip(
        reports, (40**3 + 4999, 3 * 40**3 + 999, 200 * 40 + 333)
    ):
        partition_sizes = collect_sorted_values(
            report_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert (
            sum(partition_sizes) == expected_count
            and max(partition_sizes) < 2.5 * expected_count / 24
        )


def test_index_is_range_partitioned_and_searched_without_scanning_bronze(
    spark, small_snapshot, settings, plan_of
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    index_df = discover_queries()["description_full_text_index"](spark, small_snapshot)
    ranges = collect_sorted_values(
        index_df.groupBy(F.input_file_name()).agg(F.min("term"), F.max("term")),
        "min(term)",
        "max(term)",
    )
    assert len(ranges) == 8 and all(
        prev[1] <= curr[0] for prev, curr in zip(ranges, ranges[1:])
    )
    plan = plan_of(
        discover_queries()["description_index_search"](
            spark, small_snapshot, index=index_df
        )
    )
    assert "cve_details" not in plan and re.search(r"PushedFilters: \[.*In\(term", plan)


def test_frequent_stem_is_distributed_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    index_df = inverted_index(
        spark.range(800).selectExpr(
            "string(id) AS cve_id", "'overflows overflow' AS description"
        )
    )
    assert (
        len(
            set(
                collect_sorted_values(stage_table(index_df).select(F.input_file_name()))
            )
        )
        == 8
    )


@pytest.mark.parametrize("name", SHUFFLE_FREE_JOBS)
def test_row_wise_jobs_do_not_shuffle(spark, small_snapshot, plan_of, name):
    assert "Exchange" not in plan_of(discover_queries()[name](spark, small_snapshot))


def test_trend_report_scans_facts_once_with_pushdown_and_column_pruning(
    spark, small_snapshot, plan_of
):
    plan = plan_of(discover_queries()["bi_cves_by_year"](spark, small_snapshot))
    (facts_scan,) = re.findall(r"FileScan.*cvss_facts.*", plan)
    assert re.search(r"PushedFilters: \[.*EqualTo\(source_id", facts_scan)
    assert "cvss_vector" not in plan and "description" not in plan


def test_filter_on_parsed_date_does_not_repeat_parsing(spark, small_snapshot, plan_of):
    parsed_df = with_timestamps(
        Snapshot(spark, small_snapshot).read(schemas.BRONZE), parsed="published_date"
    )
    assert plan_of(parsed_df.filter("year(parsed) > 2020")).count("regexp_replace") == 1


def test_staged_table_is_broadcast_based_on_actual_size(spark, plan_of):
    large_df = spark.range(5_000_000)
    small_df = large_df.selectExpr("id % 3 AS id").distinct()
    assert "Broadcast" not in plan_of(large_df.join(small_df, "id"))
    assert "Broadcast" in plan_of(large_df.join(stage_table(small_df), "id"))


def test_repartitions_only_sources_too_small_to_use_all_cores(
    spark, medium_snapshot, settings
):
    silver_df = Snapshot(spark, medium_snapshot).read(schemas.SILVER)
    assert repartition_if_needed(silver_df, "cve_id").rdd.getNumPartitions() > 1
    settings({"spark.sql.files.maxPartitionBytes": "1"})
    assert repartition_if_needed(silver_df, "cve_id") is silver_df


def test_counts_billions_of_rating_combinations_without_materializing_them(spark):
    ratings = {
        "CVSS 4.0": [(None, None), (Decimal(9), "CRITICAL")],
        "CVSS 3.1": [(None, "HIGH"), (Decimal(6), None)],
        "CVSS 2.0": [(Decimal(2), "LOW"), (None, "LOW")],
    }
    facts = [
        dict(
            cve_id="A",
            source_id=1,
            cvss_version=version,
            cvss_score=score,
            cvss_severity=severity,
            cvss_vector="AV:N",
        )
        for version, version_ratings in ratings.items()
        for score, severity in version_ratings * 1000
    ]
    tables = {
        schemas.DIM_CVE: [dict(cve_id="A", published_date=datetime(2024, 1, 1))],
        schemas.DIM_SOURCE: [dict(source_id=1, source_name="lab")],
        schemas.FACTS: facts,
    }
    scope = Scope(
        Gold(lambda spec: create_df(spark, spec, tables[spec])), date(2025, 1, 1), "lab"
    )
    billion = 10**9
    assert tuple(headlines.compute_risk_measures(scope).first()) == (
        8 * billion,
        50 / 7,
        4 * billion,
        4 * billion,
        0.5,
    )
    vectors_df = breakdowns.attack_vectors(scope)
    assert collect_sorted_values(
        vectors_df, "total_cves", "high_count", "low_count"
    ) == [(1, 2 * billion, 2 * billion)]
