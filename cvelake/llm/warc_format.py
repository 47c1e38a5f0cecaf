"""Byte-level handling of WARC archives (ISO 28500): per-record gzip compression and record parsing."""

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc

from cvelake.llm.arrays import flatten_bytes

BLANK_LINE = b"\r\n\r\n"
# Compressed files are read in chunks that each end with this delimiter. A complete file therefore has an extra
# delimiter after its last record, while a truncated file ends with the start of a record.
NEXT_RECORD_MARKER = b"\nWARC/1."
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "warc_headers": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_sha256": pa.string(),
    }
)

_BATCH_BYTES = 8 << 20
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER_FIELD = re.compile(
    r"\n(warc-(?:type|record-id|concurrent-to|refers-to|target-uri|date)|content-(?:type|length))[ \t]*:([^\r]*)",
    re.IGNORECASE,
)
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")


def gzip_members(records: Iterable[bytes], level: int) -> bytes:
    """Compress each record as its own gzip member to allow random access. The result always ends in a zero byte."""
    members = b"".join(zlib.compress(record, level, wbits=31) for record in records)
    return (
        members
        if members.endswith(b"\0")
        else members + zlib.compress(b"", level, wbits=31)
    )


def parse_archives(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse WARC records from rows of `file` and `piece`. Each file's rows must be contiguous and in order."""
    rows, batch_bytes = [], 0
    for file, chunks in groupby(_iter_file_chunks(pieces), itemgetter(0)):
        for record in _parse_records(chunk for _, chunk in chunks):
            rows.append(record | {"file": file})
            batch_bytes += len(record["payload"]) + len(record.get("warc_headers", ""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_file_chunks(
    pieces: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, memoryview]]:
    for batch in pieces:
        (data, offsets), file_runs, start = (
            flatten_bytes(batch["piece"]),
            pc.run_end_encode(batch["file"]),
            0,
        )
        for file, end in zip(
            file_runs.values.to_pylist(), file_runs.run_ends.to_pylist()
        ):
            yield file, data[offsets[start] : offsets[end]].data
            start = end


def _parse_records(chunks: Iterator[memoryview]) -> Iterator[dict]:
    """Yield records delimited by Content-Length. Unparseable bytes up to the next record are yielded as `damaged`."""
    buffer, offset = bytearray(), 0

    def read_more() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while buffer or read_more():
        while (header_end := buffer.find(BLANK_LINE)) < 0 and read_more():
            pass
        header = (
            buffer[:header_end].decode(errors="replace")
            if header_end > 0 and _RECORD_START.match(buffer)
            else ""
        )
        fields = [
            (name.lower(), value.strip())
            for name, value in _HEADER_FIELD.findall(_HEADER_FOLD.sub(" ", header))
        ]
        content_length = dict(fields).get("content-length", "")
        start = header_end + len(BLANK_LINE)
        end = (
            start + int(content_length)
            if re.fullmatch("[0-9]{1,10}", content_length)
            else -1
        )
        while len(buffer) < end + len(BLANK_LINE) and read_more():
            pass
        if end >= 0 and buffer.startswith(BLANK_LINE, end):
            yield _build_record(header, fields, bytes(buffer[start:end])) | {
                "offset": offset
            }
            end += len(BLANK_LINE)
        else:
            while not (next_record := _RECORD_START.search(buffer, 1)) and read_more():
                pass
            end = next_record.start() if next_record else len(buffer)
            if buffer[:end].removesuffix(NEXT_RECORD_MARKER).strip():
                yield {
                    "record_type": "damaged",
                    "offset": offset,
                    "payload": bytes(buffer[:end]),
                }
        del buffer[:end]
        offset += end


def _build_record(header: str, fields: list[tuple[str, str]], block: bytes) -> dict:
    fields_by_name = dict(fields)
    http_headers = None
    payload = block
    if fields_by_name.get("content-type", "").lower().startswith("application/http"):
        http_header_bytes, _, payload = block.partition(BLANK_LINE)
        http_headers = http_header_bytes.decode(errors="replace")
    return {
        "record_type": fields_by_name.get("warc-type", "").lower(),
        "record_id": fields_by_name.get("warc-record-id"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": fields_by_name.get("warc-refers-to"),
        "target_uri": fields_by_name.get("warc-target-uri"),
        "date": fields_by_name.get("warc-date"),
        "warc_headers": header,
        "http_headers": http_headers,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_sha256": hashlib.sha256(payload).hexdigest(),
    }
