"""Tests for ID lists, bronze loads, backups and backfills, using synthetic records and corrupt files."""

import json
from datetime import datetime
from itertools import product

import pytest

from cvelake.errors import NoDataError, SchemaError
from cvelake.jobs.backfill import backfill_bronze, backfill_silver
from cvelake.jobs.bronze import load_records, restore_backup
from cvelake.jobs.id_lists import export_feed_ids, export_year_slice
from cvelake.schemas import (
    BRONZE,
    DATA_FILES,
    ID_LIST,
    RECORD_FIELDS,
    SCRAPED_RECORDS,
    SILVER,
    SITE_PAGES,
)
from cvelake.sources.backups import read_backup, write_backup
from cvelake.sources.csv_files import read_csv
from cvelake.sources.snapshot import Snapshot
from cvelake.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_sorted_values
from tests.odd_tables import create_zip_archive
from tests.tables import create_df, add_record_metadata, record


def records(spark, *rows):
    return create_df(spark, SCRAPED_RECORDS, add_record_metadata(*rows))


def archives(spark, *contents):
    files = [
        dict(file_name=f"feed-2020-{index}.json.zip", file_bytes=content)
        for index, content in enumerate(contents)
    ]
    return create_df(spark, DATA_FILES, files)


def test_export_feed_ids_writes_csv_and_reports_counts(spark, tmp_path, caplog):
    feed = create_zip_archive(
        {
            "a.json": json.dumps(
                [
                    {"cve": {"id": cve_id}}
                    for cve_id in ("CVE-1", " CVE-1", "X-2", "CVE-3")
                ]
            )
        }
    )
    result = export_feed_ids(archives(spark, feed, b"not a zip"), str(tmp_path))
    assert result.counters == dict(archives=2, failed=1, id_rows=3, unique_ids=2)
    assert "feed-2020-1.json.zip (BadZipFile" in caplog.text
    assert_same_rows(read_csv(spark, str(tmp_path)), result.rows)


@pytest.mark.parametrize("contents", [[], [b"not a zip"]])
def test_export_feed_ids_raises_without_readable_archive(spark, tmp_path, contents):
    with pytest.raises(NoDataError):
        export_feed_ids(archives(spark, *contents), str(tmp_path))


def test_export_year_slice_filters_by_year_and_requires_cve_id(spark, tmp_path):
    (tmp_path / "ids.csv").write_text(
        'cve_id,"my note"\nCVE-2019-1,a\nCVE-2020-1,"b,c"\nCVE-2025-1,d\n'
    )
    ids_df = read_csv(spark, str(tmp_path / "ids.csv"))
    export_year_slice(ids_df, str(tmp_path / "slice"))
    assert list(map(tuple, read_csv(spark, str(tmp_path / "slice")).collect())) == [
        ("CVE-2020-1", "b,c", "2020")
    ]
    with pytest.raises(SchemaError, match="cve_id"):
        export_year_slice(ids_df.drop("cve_id"), str(tmp_path / "other"))


def test_load_keeps_first_duplicate_and_is_idempotent(spark, warehouse):
    run_time = datetime(2025, 1, 2)
    rows = (
        record("CVE-1", title="first"),
        record(" CVE-1", title="second"),
        record("nan"),
        record("CVE-2"),
    )
    batch_df = records(spark, *rows)
    first_run = load_records(warehouse, batch_df, run_time=run_time)
    assert first_run.counters == dict(received=4, inserted=2, skipped=1, failed=1)
    assert load_records(warehouse, batch_df).counters == dict(
        received=4, inserted=0, skipped=3, failed=1
    )
    assert collect_sorted_values(warehouse.read(BRONZE), "title", "loaded_at") == [
        ("Flaw CVE-2", run_time),
        ("first", run_time),
    ]


def test_load_fills_missing_columns_with_null_and_maps_legacy_source_column(
    spark, warehouse
):
    legacy_df = spark.createDataFrame(
        [("CVE-1", " lab ", True)],
        "cve_id string, source string, remotely_exploit boolean",
    )
    (row,) = load_records(warehouse, legacy_df).rows.collect()
    assert (
        row.source_identifier,
        row.remotely_exploit,
        row.title,
        row.cvss_scores,
    ) == ("lab", True, None, None)


def test_load_raises_when_bronze_table_is_missing(spark, tmp_path):
    with pytest.raises(SchemaError, match="cve_details is missing"):
        load_records(Warehouse(spark, str(tmp_path)), records(spark, record("CVE-1")))


def test_backup_round_trips_special_characters_in_every_column(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('a é🔒",\\\r\n\t#\0\ufeff', repeat=length)
    ]
    rows = [
        {name: texts[start - offset] for offset, name in enumerate(RECORD_FIELDS)}
        for start in range(len(texts))
    ]
    write_backup(create_df(spark, SCRAPED_RECORDS, rows), str(tmp_path))
    assert_same_rows(read_backup(spark, str(tmp_path)), rows)


def test_backup_overwrites_previous_backup_and_restores(spark, warehouse, tmp_path):
    backup_path = str(tmp_path / "backup")
    description = 'two\r\n"lines" C:\\' + "x" * 200_000
    write_backup(records(spark, record("CVE-1")), backup_path)
    write_backup(
        records(
            spark, record("CVE-2", description=description, ratings=[{"source": "lab"}])
        ),
        backup_path,
    )
    (row,) = restore_backup(warehouse, backup_path).rows.collect()
    assert (row.cve_id, row.description, row.cvss_scores) == (
        "CVE-2",
        description,
        '[{"source_identifier":"lab"}]',
    )


def test_restore_counts_malformed_lines_and_unreadable_files(
    warehouse, tmp_path, caplog
):
    (tmp_path / "backup-1.csv").write_text("cve_id,title\nCVE-1,fine\nCVE-2,too,long\n")
    (tmp_path / "backup-2.csv").write_bytes(b"cve_id,title\nCVE-3,\xff\n")
    counters = restore_backup(warehouse, str(tmp_path)).counters
    assert counters == dict(
        received=1, inserted=1, skipped=0, failed=1, bad_lines=1, unreadable_files=1
    )
    assert "backup-2.csv" in caplog.text


def test_backfill_counts_failed_pages_and_continues(spark, warehouse):
    cve_id_by_url = {"a": "CVE-1", "b": "CVE-1", "blank": "", "known": "CVE-9"}
    pages = [
        dict(
            fetch_id=fetch_id,
            url=url,
            page_kind="detail",
            http_status=200,
            html=f'<h5 class="fs-36 mb-1">{cve_id}</h5>',
        )
        for fetch_id, (url, cve_id) in enumerate(cve_id_by_url.items())
    ]
    id_rows = [
        dict(cve_id=f"CVE-{index}", url=url)
        for index, url in enumerate(["known", "a", "b", "blank", "gone"])
    ]
    load_records(warehouse, records(spark, record("CVE-0")))
    inputs = create_df(spark, ID_LIST, id_rows), create_df(spark, SITE_PAGES, pages)
    first_run = backfill_bronze(warehouse, *inputs)
    assert first_run.counters == dict(
        total=5, pending=4, scraped=3, inserted=1, skipped=1, failed=2
    )
    assert backfill_bronze(warehouse, *inputs).counters["inserted"] == 0


def test_backfill_resumes_after_interruption_before_silver_write(
    spark, medium_snapshot, tmp_path, stop_before
):
    inputs = [
        Snapshot(spark, medium_snapshot).read(spec) for spec in (ID_LIST, SITE_PAGES)
    ]
    baseline, interrupted = (
        Warehouse(spark, str(tmp_path / name), medium_snapshot)
        for name in ("whole", "stopped")
    )
    assert backfill_silver(baseline, *inputs).counters["silver_inserted"] > 0
    stop_before(SILVER)
    with pytest.raises(InterruptedError):
        backfill_silver(interrupted, *inputs)
    assert backfill_silver(interrupted, *inputs).counters["bronze_inserted"] == 0
    for spec in (BRONZE, SILVER):
        assert collect_sorted_values(
            interrupted.read(spec), "cve_id", "title"
        ) == collect_sorted_values(baseline.read(spec), "cve_id", "title")
