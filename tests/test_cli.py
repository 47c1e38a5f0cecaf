"""End-to-end CLI tests, from an empty directory to published views. Input files written here are synthetic."""

import json

import pytest

from cvelake.cli import main
from cvelake.schemas import BRONZE, FACTS, ID_LIST
from cvelake.sources.csv_files import read_csv, write_csv
from cvelake.sources.snapshot import Snapshot
from cvelake.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_sorted_values
from tests.odd_tables import create_zip_archive


@pytest.fixture
def cli(spark, tmp_path, capsys):
    def run_command(*args):
        main(["--warehouse", str(tmp_path / "warehouse"), *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_batch_pipeline_end_to_end(cli, small_snapshot, tmp_path):
    cli("init")
    cli("backup", small_snapshot, tmp_path / "backup")
    cli("restore", tmp_path / "backup")
    assert "distinct_categories" in cli("profile")
    cli("silver", "--mode", "insert_only", "--limit", 30)
    cli("predict")
    assert "bridge_cve_products" in cli("gold")
    assert "bi_vendor_risk" in cli("publish", "--today", "2025-10-17")
    cross_layer_sql = "SELECT prediction_rate FROM prediction_stats WHERE EXISTS (SELECT * FROM bi_vendor_risk)"
    assert "100.0" in cli("sql", cross_layer_sql)
    as_of_date_sql = "SELECT DISTINCT date_add(date(published_date), days_since_published) FROM bi_cve_age"
    assert "2025-10-17" in cli("sql", as_of_date_sql, "--today", "2030-01-01")
    assert "2030-01-01" in cli("sql", as_of_date_sql, "--today", "2030-01-01", "--live")
    cli("by-year")
    assert "CVE-" in cli("between", "dim_cve", "--start", "2025-01-01")
    assert "cvss_v4" in cli("inventory")
    assert "repeated_fact" in cli("--rows", 99, "audit")


def test_streaming_indexing_and_searching(cli, small_snapshot):
    cli("init")
    cli("stream", "ingest", small_snapshot)
    cli("load", small_snapshot)
    assert "recovered_dates" in cli("advisories", small_snapshot)
    cli("compact", "cve_details")
    cli("index")
    assert "CVE-" in cli("search", "vulnerable")
    assert "CVE-" in cli("phrase", "SQL injections")
    cli("watch", "weeks", small_snapshot, "--replay", 2, "--lateness", 0.5)
    assert "true" in cli("intake")


def test_staged_star_schema_load_views_lookups_and_json_queries(
    cli, spark, small_snapshot
):
    cli("import", small_snapshot)
    assert "reference" in cli("--rows", 99, "load-staged", small_snapshot)
    cli("refresh-views")
    assert "2025" in cli("sql", "SELECT max(cve_year) FROM bi_cves_by_year")
    cli("by-id")
    existing_id = Snapshot(spark, small_snapshot).read(BRONZE).first().cve_id
    assert "true" in cli("lookup", existing_id) and "loaded_at" in cli(
        "lookup", existing_id, "--table", "cve_details"
    )
    cli("native-json")
    assert "CVSS 3.1" in cli("json-value", "cvss_scores", "/0/version")
    cli("json-index")
    assert "CVE-" in cli("json-search", "cvss_scores", '[{"version": "CVSS 3.1"}]')


def test_exports_feed_ids_and_filters_by_year(cli, spark, tmp_path):
    feed_entries = [{"cve": {"id": f"CVE-{year}-1"}} for year in (2019, 2026)]
    (tmp_path / "feed-2026-1.json.zip").write_bytes(
        create_zip_archive({"a.json": json.dumps(feed_entries)})
    )
    (tmp_path / "feed-2027-1.json").write_text(json.dumps({"id": "CVE-2027-1"}))
    cli("feeds", tmp_path, tmp_path / "ids")
    cli("slice", tmp_path / "ids", tmp_path / "slice", "--years", "2025-2030")
    assert collect_sorted_values(
        read_csv(spark, str(tmp_path / "slice")), "cve_id"
    ) == ["CVE-2026-1", "CVE-2027-1"]


def test_backfill_and_poll_after_snapshot_import(cli, spark, small_snapshot, tmp_path):
    snapshot = Snapshot(spark, small_snapshot)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    cli("import", small_snapshot)
    assert_same_rows(warehouse.read(FACTS), snapshot.read(FACTS))
    write_csv(snapshot.read(ID_LIST), str(tmp_path / "ids"))
    cli("backfill", tmp_path / "ids", small_snapshot)
    cli("poll", small_snapshot)
    assert set(collect_sorted_values(warehouse.read(BRONZE), "loaded_by")) == {
        None,
        "backfill",
        "poll",
    }


def test_classifies_csv_titles(cli, tmp_path):
    lines = [
        "title,category",
        "SQL in login,Injection",
        "Stored XSS,Scripting",
        "the of,Unknown",
    ]
    (tmp_path / "titles.csv").write_text("\n".join(lines))
    assert "|3|2|2|1.0|" in cli("classify", tmp_path / "titles.csv").replace(" ", "")


def test_writes_query_output_to_parquet(cli, spark, small_snapshot, tmp_path):
    assert "top_critical_cves: " in cli("queries")
    cli("--output", tmp_path / "top", "query", "top_critical_cves", small_snapshot)
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_missing_table_exits_with_error_message(cli, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli("silver")
    assert "bronze table cve_details is missing" in capsys.readouterr().err
