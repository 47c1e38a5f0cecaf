import gzip
import hashlib
import zlib
from datetime import datetime

import pytest

from cvelake.llm import queries
from cvelake.llm.warc import assemble_captures, read_records, restore_pages, write_pages
from tests.llm.corpora import (
    to_multiset,
    generate_text,
    read_snapshot_rows,
    with_clashing_columns,
)

NOON = datetime(2024, 5, 6, 12)


def expected_pages(rows):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *dedup_fields


def round_trip(spark, rows, output_dir):
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    write_pages(pages_df, str(output_dir), NOON)
    return restore_pages(
        assemble_captures(read_records(spark, str(output_dir)))
    ).collect()


def record(kind, record_id, *concurrent_to, block=b"body"):
    """Build a synthetic WARC record, formatted as a third-party crawler might write it."""
    headers = [
        f"warc-type: {kind}",
        f"WARC-Record-ID:\r\n <{record_id}>",
        "WARC-Date: 2024-05-06T12:00:00Z",
    ]
    headers += [
        *(f"WARC-Concurrent-To: <{related_id}>" for related_id in concurrent_to),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def test_archived_pages_matches_reference_on_snapshot(spark, small_snapshot):
    expected = expected_pages(
        read_snapshot_rows(small_snapshot, "pages", "page_id", "url", "html")
    )
    assert to_multiset(
        row[:5] for row in queries.archived_pages(spark, small_snapshot).collect()
    ) == to_multiset(expected)


def test_edge_case_pages_round_trip(spark, tmp_path):
    html_with_warc_record = (
        "<p>\r\n\r\n\r\r\n\r\n\x00" + record("response", "decoy").decode() + "\r\n"
    )
    html_bodies = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        html_with_warc_record,
        generate_text(1, 60_000),
        *[generate_text(2, 99)] * 120,
    ]
    rows = [
        (500 - n, f"https://example.org/{n}?q#top", html)
        for n, html in enumerate(html_bodies)
    ]
    rows += [
        (1, None, "a"),
        (1, None, "a"),
        (-2, "odd url\r\nWARC-Type: request", "b"),
        (None, "", "c"),
    ]
    restored_rows = round_trip(spark, rows, tmp_path / "out")
    assert to_multiset(row[:5] for row in restored_rows) == to_multiset(
        expected_pages(rows)
    )
    assert to_multiset((row.page_id, row.html) for row in restored_rows) == to_multiset(
        (page_id, html or "") for page_id, _, html in rows
    )
    urls = {row.page_id: row.url for row in restored_rows}
    assert (urls[500], urls[1], urls[-2]) == (
        rows[0][1],
        None,
        "odd%20url%0D%0AWARC-Type:%20request",
    )

    members = []
    for archive in (tmp_path / "out").glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(members) == 3 * len(rows)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


def test_concurrent_records_are_joined_across_files_in_either_direction(
    spark, tmp_path
):
    binary_payload = bytes(range(256)) * 3
    responses = [
        record("warcinfo", "info"),
        record("response", "r1", "q1", block=binary_payload),
        record("revisit", "r2"),
    ]
    responses += [
        b"deliberately corrupted\r\n",
        record("response", "r3"),
        record("response", "cut off")[:-6],
    ]
    requests_and_metadata = [
        record("request", "q1"),
        record("metadata", "m1", "q1"),
        record("metadata", "m2", "r1", "r2", "q1"),
    ]
    requests_and_metadata += [
        record("request", "q2", "r2"),
        record("request", "q2", "r2"),
        record("request", "lost", "nowhere"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, responses)))
    (tmp_path / "b.warc").write_bytes(b"".join(requests_and_metadata))

    records_df = read_records(spark, str(tmp_path))
    with pytest.warns(UserWarning, match="2 damaged"):
        captures = {
            row.capture_id: row for row in assemble_captures(records_df).collect()
        }
    assert {
        capture_id: (
            row.response.record_type,
            [related.record_id for related in row.requests + row.metadata],
        )
        for capture_id, row in captures.items()
    } == {
        "<r1>": ("response", ["<q1>", "<m1>", "<m2>"]),
        "<r2>": ("revisit", ["<q2>", "<m2>"]),
        "<r3>": ("response", []),
        "<lost>": (None, ["<lost>"]),
    }
    assert (captures["<r1>"].response.payload, captures["<r1>"].date) == (
        binary_payload,
        NOON,
    )
    assert records_df.filter("record_type = 'damaged'").count() == 2


def test_truncated_archive_keeps_complete_records_and_is_reported_as_damaged(
    spark, tmp_path
):
    members = [
        gzip.compress(record("response", f"r{i}", block=generate_text(i, 900).encode()))
        for i in range(3)
    ]
    intact_archive = b"".join(members)
    # Synthetic archives; all but the first are deliberately corrupted.
    archives = {
        "whole": intact_archive,
        "cut late": intact_archive[:-500],
        "cut early": intact_archive[:90],
        "no gzip": b"plain text",
    }
    for name, content in (archives | {"nothing": gzip.compress(b"")}).items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    actual_df = read_records(spark, str(tmp_path)).selectExpr(
        "url_decode(substring_index(file, '/', -1))", "record_type"
    )
    expected = [("whole", "response")] * 3 + [("cut late", "response")] * 2
    expected += [(name, "damaged") for name in archives if name != "whole"]
    assert to_multiset(actual_df.collect()) == to_multiset(
        (f"{name}.warc.gz", kind) for name, kind in expected
    )


def test_empty_table(spark, tmp_path):
    assert round_trip(spark, [], tmp_path / "out") == []
