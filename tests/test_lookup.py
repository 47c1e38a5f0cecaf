"""Tests for looking up rows by CVE ID in the bucketed tables."""

import re

import pytest

from cvelake.errors import SchemaError
from cvelake.sources.keyed import MAX_PUSHDOWN_IDS, KeyedStore, Request
from cvelake.sources.warehouse import SMALL_PAGE_OPTIONS
from tests.compare import collect_sorted_values

NUM_ROWS = 400_000


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Return a store of even IDs, with a third of the rows on CVE-0 and no catalog entry, as in a new process."""
    keyed_store = KeyedStore(spark, str(tmp_path_factory.mktemp("keyed")))
    keyed_store.write(
        "ratings",
        spark.range(NUM_ROWS).selectExpr(
            "id", "'CVE-' || if(id % 3 = 0, 0, 2 * id) AS cve_id"
        ),
    )
    for table in spark.catalog.listTables(pattern="ratings_by_id_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return keyed_store


def collect_with_scan_metrics(df):
    """Collect `df` and return its rows, the executed plan and the Parquet scan's output row count."""
    rows = df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    metric = plan.collectLeaves().head().metrics().get("numOutputRows")
    return rows, plan.toString(), metric.get().value() if metric.isDefined() else None


def test_small_lookup_prunes_buckets_and_pages(spark, store, settings):
    # The plan only reports SelectedBucketsCount for a bucketed scan (one bucket per task).
    settings({"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"})
    ids = ["CVE-2", "CVE-2", "CVE-500002", None, "cve-4", " CVE-4", "it's"]
    rows, plan, rows_scanned = collect_with_scan_metrics(
        store.fetch("ratings", Request.of(spark, ids))
    )
    assert sorted(map(tuple, rows)) == [(1, "CVE-2"), (250_001, "CVE-500002")]
    assert int(re.search(r"SelectedBucketsCount: (\d+) out of 16", plan)[1]) <= 5
    assert (
        rows_scanned
        <= 5 * int(SMALL_PAGE_OPTIONS["parquet.page.row.count.limit"])
        == NUM_ROWS / 40
    )


def test_bloom_filters_skip_pages_for_missing_ids_within_min_max_range(spark, store):
    rows, _, rows_scanned = collect_with_scan_metrics(
        store.fetch("ratings", Request.of(spark, ["CVE-300001", "CVE-41"]))
    )
    assert (rows, rows_scanned) == ([], 0)


def test_large_lookup_shuffles_only_requested_ids(spark, store, no_broadcast):
    request = Request.of(
        spark, spark.range(6 * MAX_PUSHDOWN_IDS).selectExpr("'CVE-' || id AS cve_id")
    )
    rows, plan, _ = collect_with_scan_metrics(
        store.fetch("ratings", request).groupBy("cve_id").count()
    )
    assert request.listed is None and len(rows) == 2 * MAX_PUSHDOWN_IDS + 1
    assert dict(rows)["CVE-0"] == NUM_ROWS // 3 + 1
    final_plan = plan.split("== Initial Plan ==")[0]
    assert "Bucketed: true" in final_plan and final_plan.count("Exchange") == 1
    assert final_plan.index("Exchange") > final_plan.index("Bucketed: true")


def test_empty_request_empty_table_and_missing_table(spark, store):
    assert store.fetch("ratings", Request.of(spark, [])).isEmpty()
    for count in (0, 2):
        store.write("short", spark.range(count).selectExpr("'a' AS cve_id"))
        assert (
            collect_sorted_values(
                store.fetch("short", Request.of(spark, ["a"])), "cve_id"
            )
            == ["a"] * count
        )
    with pytest.raises(SchemaError, match="no copy of other"):
        store.fetch("other", Request.of(spark, []))
