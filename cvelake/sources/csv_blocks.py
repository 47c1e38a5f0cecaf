"""A splittable reader for multiline CSV, so that multiple tasks can read one file in parallel.

A task that starts at an arbitrary line can't tell whether it is inside a quoted field, so each block
of lines is scanned under both assumptions. A window function over the small block summaries then
propagates the actual quote state. When a record spans a block boundary, its remainder is appended to
the block where it started.

The dialect matches Python's `csv` module: a quote only opens a quoted field at the start of the field.
"""

import codecs
import csv
import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cvelake.functions.sql import columns, alias_expressions
from cvelake.operators.staging import stage_table

# Spark reads Parquet in batches of a few thousand rows, so each row must be small.
BLOCK_BYTES = 16 << 10

_QUOTED_TAIL_PATTERN = rb'(?:[^"]++|"")*+"'
_FIELD_PATTERN = rb'(?:"%b|(?!"))[^,\r\n]*+' % _QUOTED_TAIL_PATTERN
_COMPLETE_FIELDS_RE = re.compile(
    rb"(?:%b[,\r\n])*+(?:%b)?" % (_FIELD_PATTERN, _FIELD_PATTERN)
)
_RECORD_TAIL_RE = re.compile(
    rb"%b[^,\r\n]*+(?:,%b)*+(?:[\r\n]|\Z)" % (_QUOTED_TAIL_PATTERN, _FIELD_PATTERN)
)

_BLOCK_SCHEMA = pa.schema(
    dict(file_name=pa.string(), start=pa.int64(), data=pa.binary(), is_utf8=pa.bool_())
    | dict.fromkeys(["from_plain", "from_quoted", "cut"], pa.int32())
)
_BLOCKS_PER_BATCH = 64
_MAX_FIELD_SIZE = 2**31 - 1


def read_blocks(
    spark: SparkSession, location: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the CSV files at `location` as blocks. Spark splits files of any size into byte ranges."""
    lines = spark.read.text(location, lineSep="\n", pathGlobFilter="*.csv")
    metadata_exprs = alias_expressions(
        file_name="_metadata.file_name", start="_metadata.file_block_start"
    )
    lines_with_metadata = lines.selectExpr(
        *metadata_exprs, "concat(binary(value), X'0A') AS data"
    )
    return lines_with_metadata.mapInArrow(
        partial(_scan_blocks, block_bytes), from_arrow_schema(_BLOCK_SCHEMA)
    )


def split_into_blocks(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Split files stored as (`file_name`, `file_bytes`) rows into blocks."""
    whole_files = files.selectExpr("file_name", "0L AS start", "file_bytes AS data")
    return whole_files.mapInArrow(
        partial(_scan_blocks, block_bytes), from_arrow_schema(_BLOCK_SCHEMA)
    )


def split_records(blocks: DataFrame) -> DataFrame:
    """Parse blocks into records with `file_name`, `fields` and a `position` that increases within each file.

    Blank lines are skipped. A file containing invalid UTF-8 produces a single row with null `fields`.
    Each record must fit in memory.
    """
    blocks = stage_table(blocks)
    quote_states = stage_table(_resolve_quote_states(blocks.drop("data")))
    readable_blocks = blocks.select("file_name", "start", "data").join(
        quote_states.where("is_readable"), ["file_name", "start"]
    )
    head_expr = "struct(start, substr(data, 1, head) AS data) AS head"
    heads = readable_blocks.where("head > 0").selectExpr(
        "file_name", "owner", head_expr
    )
    continuations = heads.groupBy("file_name", *columns(start="owner")).agg(
        *columns(ends="sort_array(collect_list(head)).data")
    )
    owner_blocks = readable_blocks.where("head < length(data)").join(
        stage_table(continuations), ["file_name", "start"], "left"
    )
    fragments_expr = (
        "array_prepend(nvl(ends, array()), substr(data, head + 1)) AS pieces"
    )
    aligned_blocks = owner_blocks.selectExpr("file_name", "start", fragments_expr)
    records = aligned_blocks.mapInArrow(
        _parse_record_batches, "file_name string, position long, fields array<string>"
    )
    return records.union(
        quote_states.where("NOT is_readable AND owner IS NULL").selectExpr(
            "file_name", "0L", "NULL"
        )
    )


def _resolve_quote_states(summaries: DataFrame) -> DataFrame:
    """Compute each block's `head`: the number of leading bytes that continue a record from the block at offset `owner`.

    A block either resets the quote state to a fixed value, preserves it, or flips it. The initial
    state of a block therefore follows from the last reset and the number of flips since then.
    """
    preceding_window = "OVER (PARTITION BY file_name ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    last_reset_expr = f"last(if(from_plain = from_quoted, from_plain + flips, NULL), true) {preceding_window}"
    return (
        summaries.selectExpr(
            "*", f"count_if(from_plain > from_quoted) {preceding_window} AS flips"
        )
        .selectExpr(
            "*", f"(nvl({last_reset_expr}, 0) + flips) % 2 = 1 AS starts_quoted"
        )
        .selectExpr(
            "file_name",
            "start",
            *alias_expressions(
                head=f"if(starts_quoted, nvl(cut, {_MAX_FIELD_SIZE}), 0)",
                owner=f"max(if(starts_quoted AND cut IS NULL, NULL, start)) {preceding_window}",
                is_readable="every(is_utf8) OVER (PARTITION BY file_name)",
            ),
        )
    )


def _scan_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for blocks in batched(_iter_blocks(rows, block_bytes), _BLOCKS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*blocks))), _BLOCK_SCHEMA)


def _iter_blocks(rows: Iterable[list], block_bytes: int) -> Iterator[tuple]:
    """Group the consecutive lines of each byte range into blocks. All ranges but the first begin after their `start`."""
    for (file_name, start), range_rows in groupby(rows, itemgetter(0, 1)):
        start += start > 0
        for data in _concat_lines(
            (line for *_, chunk in range_rows for line in io.BytesIO(chunk)),
            block_bytes,
        ):
            data = data if start else data.removeprefix(codecs.BOM_UTF8)
            yield file_name, start, data, _is_utf8(data), *_scan_quote_state(data)
            start += len(data)


def _concat_lines(lines: Iterable[bytes], target_bytes: int) -> Iterator[bytes]:
    block = bytearray()
    for line in lines:
        block += line
        if len(block) >= target_bytes:
            yield bytes(block)
            block.clear()
    if block:
        yield bytes(block)


def _scan_quote_state(data: bytes) -> tuple[int, int, int | None]:
    """Return `(from_plain, from_quoted, cut)` for a block.

    The first two indicate whether `data` ends inside quotes when it starts outside or inside quotes,
    respectively. In the latter case, `cut` is the offset where the continued record ends, if it does.
    """

    def ends_quoted(start: int) -> int:
        return int(_COMPLETE_FIELDS_RE.match(data, start).end() < len(data))

    tail_match = _RECORD_TAIL_RE.match(data)
    return (
        ends_quoted(0),
        ends_quoted(tail_match.end()) if tail_match else 1,
        tail_match and tail_match.end(),
    )


def _is_utf8(data: bytes) -> bool:
    return data.decode(errors="replace").encode() == data


def _parse_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse record-aligned blocks, numbering records from each block's start offset.

    A block has no more records than bytes, so its positions never overlap with the next block's.
    """
    csv.field_size_limit(_MAX_FIELD_SIZE)
    for batch in batches:
        for file_name, start, fragments in zip(*batch.columns):
            text = b"".join(fragments.as_py()).decode()
            fields = pa.array(
                filter(None, csv.reader(io.StringIO(text, newline=""))),
                pa.list_(pa.string()),
            )
            positions = pa.array(
                range(start.as_py(), start.as_py() + len(fields)), pa.int64()
            )
            yield pa.record_batch(
                dict(
                    file_name=pa.repeat(file_name, len(fields)),
                    position=positions,
                    fields=fields,
                )
            )
