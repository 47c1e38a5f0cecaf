"""Tests that chunked reads of large CSV files and JSON feeds match whole-file reads, using synthetic files."""

import csv
import io
import json
import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cvelake.jobs.bronze import restore_backup
from cvelake.schemas import DATA_FILES
from cvelake.sources import feeds
from cvelake.sources.csv_blocks import read_blocks, split_into_blocks, split_records
from cvelake.sources.feeds import iter_feed_rows
from cvelake.sources.json_stream import JsonStream
from tests.compare import collect_sorted_values
from tests.odd_tables import create_zip_archive
from tests.tables import create_df

JSON_FRAGMENTS = [
    *'[]{},:" \n\\',
    '"a"',
    '"\\u00e9"',
    "1",
    "-1.5e+10",
    "true",
    "null",
    '{"k": [1, "x"]}',
    "0" * 20,
]


def group_records_by_file(records_df):
    records_by_file = {}
    for file_name, _, fields in sorted(records_df.collect()):
        records_by_file.setdefault(file_name, []).append(fields)
    return records_by_file


def parse_csv_records(text):
    return list(filter(None, csv.reader(io.StringIO(text, newline=""))))


@pytest.mark.parametrize("block_bytes", [1, 25])
def test_block_parsing_matches_csv_reader_for_random_quoting(spark, block_bytes):
    rng = random.Random(block_bytes)
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ',"',
        '",',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        "\\",
    ]
    texts = {
        str(i): "".join(rng.choices(fragments, k=rng.randrange(80))) for i in range(400)
    }
    files = [
        dict(file_name=name, file_bytes=text.encode("utf-8-sig"))
        for name, text in texts.items()
    ]
    actual = group_records_by_file(
        split_records(
            split_into_blocks(create_df(spark, DATA_FILES, files), block_bytes)
        )
    )
    assert actual == {
        name: records
        for name, text in texts.items()
        if (records := parse_csv_records(text))
    }


def test_large_csv_is_parsed_in_parallel_preserving_order_and_error_counts(
    spark, warehouse, tmp_path, settings
):
    rows = [["title", "cve_id", "source", "title"]]
    for i in range(6000):
        multiline_text = (
            f'line one\nCVE-0,"looks like a record",{i}\r\n'
            * (3000 if i == 77 else i % 4)
            + "end"
        )
        rows.append(
            ["hidden", f"CVE-{i % 4000}", "lab", f"{i} {multiline_text}"]
            + ["extra"] * (i % 100 == 1)
        )
    (backup_dir := tmp_path / "backups").mkdir()
    with open(backup_dir / "large.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(rows)
    (backup_dir / "spoiled at its end.csv").write_bytes(
        (backup_dir / "large.csv").read_bytes() + b"\xff"
    )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "40k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    blocks_df = read_blocks(spark, str(backup_dir / "large.csv"))
    assert blocks_df.selectExpr("spark_partition_id()").distinct().count() > 10
    assert group_records_by_file(split_records(blocks_df)) == {"large.csv": rows}
    result = restore_backup(warehouse, str(backup_dir))
    first_title_by_id = {row[1]: row[3] for row in reversed(rows[1:]) if len(row) == 4}
    assert (
        dict(
            collect_sorted_values(
                result.rows.filter("source_identifier = 'lab'"), "cve_id", "title"
            )
        )
        == first_title_by_id
    )
    assert (result.counters["bad_lines"], result.counters["unreadable_files"]) == (
        60,
        1,
    )


def parse_json_stream(stream):
    if stream.peek() == "{":
        return {key: parse_json_stream(stream) for key in stream.keys()}
    return list(stream.elements()) if stream.peek() == "[" else stream.value()


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=8),
    st.sampled_from(["%s", "[%s]", '{"a": 1, "b": %s}']),
)
def test_json_stream_matches_json_loads_on_valid_and_invalid_input(fragments, template):
    text = template % "".join(fragments)
    try:
        expected = json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        expected = ValueError
    try:
        actual = parse_json_stream(
            stream := JsonStream(io.StringIO(text), read_characters=2)
        )
        stream.expect("")
    except ValueError:
        actual = ValueError
    assert actual == expected


def make_feed_json(count):
    items = [
        {"cve": {"id": f"CVE-{i}", "descriptions": "long " * 400}} for i in range(count)
    ]
    return json.dumps({"format": {"version": 2}, "vulnerabilities": items})


def test_peak_memory_does_not_grow_with_feed_size(monkeypatch):
    monkeypatch.setattr(feeds, "_ROWS_PER_BATCH", 100)
    peaks = []
    for count in (1000, 10_000):
        archive = create_zip_archive({"feed.json": make_feed_json(count)})
        tracemalloc.start()
        assert (
            sum(
                row["cve_id"] == f"CVE-{i}"
                for i, row in enumerate(iter_feed_rows("a.zip", archive))
            )
            == count
        )
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.2 * peaks[0] and peaks[1] < len(make_feed_json(10_000)) / 5


@pytest.mark.parametrize("ending", [b"", b"]} x", b", \xff]}", b",]}"])
def test_feed_corrupted_near_end_yields_only_error_row(monkeypatch, ending):
    monkeypatch.setattr(feeds, "_ROWS_PER_BATCH", 100)
    (row,) = iter_feed_rows(
        "a.zip",
        create_zip_archive({"feed.json": make_feed_json(500).encode()[:-2] + ending}),
    )
    assert list(row) == ["error"]


def test_archive_with_bad_checksum_yields_error_row():
    archive = bytearray(create_zip_archive({"feed.json": make_feed_json(500)}))
    archive[archive.rindex(b"PK\x01\x02") + 16] ^= 1
    assert [
        "CRC" in row["error"] for row in iter_feed_rows("a.zip", bytes(archive))
    ] == [True]


@pytest.mark.parametrize(
    "text, ids",
    [
        (
            '{"vulnerabilities": [{"id": "a"}], "vulnerabilities": [1, {"id": "b"}, {}]}',
            ["b", None],
        ),
        (
            '{"vulnerabilities": [{"id": "a"}], "vulnerabilities": 1, "id": "outer"}',
            ["outer"],
        ),
        ('[{"id": "a"}, {"cve": {}}, {"cve": {"id": "late"}}]', [None, "late"]),
    ],
)
def test_parses_uncompressed_feeds_with_irregular_structure(text, ids):
    assert [
        row["cve_id"] for row in iter_feed_rows("feed-2020-1.json", text.encode())
    ] == ids
