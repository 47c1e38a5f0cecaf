"""Parser for the yearly JSON feeds, named `feed-YYYY-*.json.zip` or, when extracted, `feed-YYYY-*.json`.

A task holds a file's raw bytes in memory, but decompresses and parses them one item at a time.
"""

import io
import json
import zipfile
from collections.abc import Iterable, Iterator
from itertools import batched, chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from cvelake.defaults import ALL_YEARS
from cvelake.functions.sql import literal
from cvelake.functions.text import trim
from cvelake.operators.projection import with_columns
from cvelake.operators.sizing import repartition_if_needed
from cvelake.sources.json_stream import JsonStream

FEED_PATTERN = "feed-*.{json,json.zip}"

# Maps each ID list column to its source key in an item's `cve` object.
_FEED_KEYS = {
    "cve_id": "id",
    "published": "published",
    "last_modified": "lastModified",
    "source_identifier": "sourceIdentifier",
}
_FILE_NAME_PATTERN = literal(r"(?s)^feed-(\d{4})-.*\.json(?:\.zip)?\z")
_FEED_YEAR_EXPR = f"int(nullif(regexp_extract(file_name, {_FILE_NAME_PATTERN}, 1), ''))"
_ROWS_PER_BATCH = 10_000


def filter_zip_files(files: DataFrame) -> DataFrame:
    """Keep only ZIP files, for directories where extracted feeds are leftover copies of the archives."""
    return files.filter("endswith(file_name, '.zip')")


def parse_feed_items(files: DataFrame, years: range = ALL_YEARS) -> DataFrame:
    """Parse the feeds for `years` into one row per item, with `feed_year`, `file_name` and `position`.

    An unreadable archive produces a single row with an `error` instead, so every archive has exactly
    one row at position 1. `cve_id` is trimmed, and set to null unless it starts with `CVE-`.
    """
    archives = files.filter(
        f"startswith(file_name, 'feed-') AND {_FEED_YEAR_EXPR} BETWEEN {years[0]} AND {years[-1]}"
    )
    items = repartition_if_needed(
        archives.select("file_name", "file_bytes"), "file_name"
    ).mapInArrow(
        _unpack_archives,
        f"position int, file_name string, error string, {' string, '.join(_FEED_KEYS)} string",
    )
    cve_id = trim("cve_id")
    return with_columns(
        items,
        feed_year=_FEED_YEAR_EXPR,
        cve_id=f"if(startswith({cve_id}, 'CVE-'), {cve_id}, NULL)",
    )


def _unpack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"position": pa.int32()}
        | dict.fromkeys(["file_name", "error", *_FEED_KEYS], pa.string())
    )
    files = (
        (name.as_py(), content.as_py())
        for batch in batches
        for name, content in zip(*batch.columns)
    )
    rows = (
        row | {"file_name": name, "position": position}
        for name, content in files
        for position, row in enumerate(iter_feed_rows(name, content), start=1)
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def iter_feed_rows(file_name: str, file_bytes: bytes) -> Iterator[dict]:
    """Yield the fields of each item's `cve` object, falling back to top-level IDs only if no item has such fields.

    A file that fails at any point yields only an `error` row, so large files are validated in a separate pass.
    """
    try:
        items = _read_items(file_name, file_bytes)
        first_batch = list(islice(items, _ROWS_PER_BATCH))
        skip_count, has_cve_fields = _prescan_items(chain(first_batch, items))
    except Exception as error:
        # Corrupt archives raise many exception types, and one bad file must not block the others.
        yield {"error": f"{type(error).__name__}: {error}"}
        return
    for item in islice(
        (
            first_batch
            if len(first_batch) < _ROWS_PER_BATCH
            else _read_items(file_name, file_bytes)
        ),
        skip_count,
        None,
    ):
        if not has_cve_fields:
            yield {"cve_id": _as_text(item.get("id"))}
        elif "cve" in item:
            yield {
                column: _as_text(item["cve"].get(key))
                for column, key in _FEED_KEYS.items()
            }


def _prescan_items(items: Iterable[dict | None]) -> tuple[int, bool]:
    """Return the number of overridden leading items to skip, and whether any remaining item has `cve` fields."""
    skip_count = 0
    has_cve_fields = False
    has_id = False
    for count, item in enumerate(items, start=1):
        if item is None:
            skip_count = count
            has_cve_fields = False
            has_id = False
        else:
            has_cve_fields = has_cve_fields or bool(item.get("cve"))
            has_id = has_id or "id" in item
    if not (has_cve_fields or has_id):
        raise ValueError("no item with an id")
    return skip_count, has_cve_fields


def _read_items(file_name: str, file_bytes: bytes) -> Iterator[dict | None]:
    """Yield the objects in `vulnerabilities` or the root array, falling back to the root object itself.

    The last occurrence of a duplicate key takes precedence, so a None sentinel marks all earlier items as overridden.
    """
    stream = JsonStream(
        io.TextIOWrapper(_open_feed(file_name, file_bytes), "utf-8", newline="")
    )
    if stream.peek() == "[":
        yield from _select_id_fields(stream.elements())
    else:
        root, has_item_array = {}, False
        for key in stream.keys():
            if key == "vulnerabilities":
                yield None
                has_item_array = stream.peek() == "["
            if key == "vulnerabilities" and has_item_array:
                yield from _select_id_fields(stream.elements())
            elif key in ("id", "cve"):
                root[key] = stream.value()
            else:
                stream.value()
        yield from _select_id_fields([] if has_item_array else [root])
    stream.expect("")


def _open_feed(file_name: str, file_bytes: bytes) -> BinaryIO:
    if not file_name.endswith(".zip"):
        return io.BytesIO(file_bytes)
    archive = zipfile.ZipFile(io.BytesIO(file_bytes))
    for member in archive.infolist():
        if member.filename.endswith(".json"):
            return archive.open(member)
    raise ValueError("no .json member")


def _select_id_fields(items: Iterable[object]) -> Iterator[dict]:
    """Yield the JSON objects in `items`, keeping only the keys needed for the ID list."""
    for item in items:
        if isinstance(item, dict):
            selected = {"id": item["id"]} if "id" in item else {}
            if isinstance(cve := item.get("cve"), dict):
                selected["cve"] = {
                    key: cve[key] for key in _FEED_KEYS.values() if key in cve
                }
            yield selected


def _as_text(value: object) -> str | None:
    if isinstance(value, str):
        # JSON strings may contain lone surrogates, which can't be encoded as UTF-8.
        return value.encode(errors="replace").decode()
    return None if value is None else json.dumps(value)
