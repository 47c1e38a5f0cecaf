"""Write pages as WARC transactions, and read web archives as one nested row per capture.

A crawler stores each fetch as request, response and metadata records. They reference each other through
WARC-Concurrent-To and need not be adjacent or in the same file. All data goes through Spark's own readers
and committers, so any storage backend works and task retries don't produce duplicate output.
"""

import warnings
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cvelake.functions.sql import columns, literal, alias_expressions
from cvelake.llm.corpus import materialize, sanitize_text, use_write_conf
from cvelake.llm.warc_format import (
    NEXT_RECORD_MARKER,
    RECORD_SCHEMA,
    gzip_members,
    parse_archives,
)
from cvelake.sources import files

# Smaller payloads aren't deduplicated, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100
CAPTURES_PER_FILE = 50_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Size of an empty gzip member.
_EMPTY_GZIP_BYTES = 20
_PLACEHOLDER_URL = "about:blank"
_IS_CAPTURE = "record_type IN ('response', 'revisit', 'resource')"
_RESPONSE_COLUMNS = "record_type, refers_to, warc_headers, http_headers, payload, payload_bytes, payload_sha256, file, offset"
_HTTP_RESPONSE_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def write_pages(
    pages: DataFrame, path: str, captured_at: datetime, gzip_level: int = 3
) -> None:
    """Write `page_id`, `url` and `html` as `.warc.gz` files to the new directory `path`.

    Each row produces a request, a response and a metadata record containing the id. Payloads of at least
    `MIN_REVISIT_BYTES` are deduplicated: the first page by id and then url is written as the response,
    and the rest as revisits of it. Null ids sort first and duplicate rows are each written. Null html is
    treated as empty, a missing url becomes `about:blank`, and whitespace in urls is percent-encoded.
    """
    spark = pages.sparkSession
    uri = F.expr(f"nvl(nullif(make_valid_utf8(url), ''), '{_PLACEHOLDER_URL}')")
    for char in " \t\r\n":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    page = F.struct(F.col("page_id").cast("long").alias("id"), uri.alias("uri"))
    normalized = pages.select(page.alias("page"), sanitize_text("html").alias("html"))
    with_digest = normalized.withColumn("digest", F.sha2("html", 256))
    by_digest = with_digest.where(f"octet_length(html) >= {MIN_REVISIT_BYTES}").groupBy(
        "digest"
    )
    originals = materialize(
        by_digest.agg(*columns(original="min(page)", copies="count(*)")).where(
            "copies > 1"
        )
    )
    flagged = with_digest.join(originals, "digest", "left").withColumn(
        "is_revisit", F.expr("(page != original) <=> true")
    )

    @F.arrow_udf("binary")
    def compress(transactions: pa.Array) -> pa.Array:
        return pa.array(
            [
                gzip_members(records, gzip_level)[:-1]
                for records in transactions.to_pylist()
            ],
            pa.binary(),
        )

    # The text writer outputs each row's bytes unchanged, and its line separator restores the trailing zero byte.
    rows = flagged.select(
        compress(F.expr(_transaction_expr(captured_at))).cast("string")
    )
    with use_write_conf(spark):
        rows.write.option("maxRecordsPerFile", CAPTURES_PER_FILE).text(
            path, compression="none", lineSep="\0"
        )
    for name in files.list_dir(spark, path):
        if name.endswith(".txt"):
            files.rename(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc.gz` and `.warc` files under `path` as one row per record, with payload size and SHA-256.

    A compressed file is streamed through a single task, while an uncompressed one is loaded into memory
    in full. `offset` is in uncompressed bytes. Unparseable bytes produce a row of type `damaged`, as does
    the point where a compressed file is truncated; earlier records are kept. The result is materialized.
    """
    options = {"recursiveFileLookup": "true", "lineSep": NEXT_RECORD_MARKER.decode()}
    compressed = spark.read.options(**options, ignoreCorruptFiles="true").text(
        path, pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.load(
        path, "binaryFile", **options, pathGlobFilter="*.warc"
    )
    chunk = F.concat(F.col("value").cast("binary"), F.lit(NEXT_RECORD_MARKER))
    chunks = compressed.select("_metadata.file_path", chunk).union(
        uncompressed.select("path", "content")
    )
    records = materialize(
        chunks.toDF("file", "piece").mapInArrow(
            parse_archives, from_arrow_schema(RECORD_SCHEMA)
        )
    )

    gzip_files = spark.read.load(
        path, "binaryFile", **options, pathGlobFilter="*.warc.gz"
    )
    gzip_files = gzip_files.where(f"length NOT IN (0, {_EMPTY_GZIP_BYTES})")
    damaged_exprs = alias_expressions(
        file="_metadata.file_path", offset="0L", record_type="'damaged'"
    )
    unreadable_files = gzip_files.selectExpr(*damaged_exprs).join(
        records.select("file").distinct(), "file", "left_anti"
    )
    return records.unionByName(materialize(unreadable_files), allowMissingColumns=True)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture, with `capture_id`, `target_uri`, `date`, `response`, `requests` and `metadata`.

    Every response, revisit or resource record is a capture, even if its id is duplicated. A request or
    metadata record is attached to the captures that it references or that reference it. Metadata is also
    attached to the captures of the requests it references. An unmatched record produces a row whose
    `response` fields are all null.

    Payloads are shuffled only if they are selected downstream. `records` is scanned several times, so it
    should be materialized, as by `read_records`. Damaged records are skipped, with a warning giving their count.
    """
    records = records.select(*RECORD_SCHEMA.names)
    n_damaged, example_file = (
        records.where("record_type = 'damaged'")
        .selectExpr("count(*)", "min(file)")
        .first()
    )
    if n_damaged:
        warnings.warn(
            f"{n_damaged} damaged stretches hold no capture, for one in {example_file}",
            stacklevel=2,
        )
    records = records.withColumn(
        "record_id", F.expr("nvl(record_id, concat(file, '#', offset))")
    )
    captures = records.where(_IS_CAPTURE)
    related_records = records.where("record_type IN ('request', 'metadata')")
    record_struct = "struct(record_id, warc_headers, http_headers, payload)"
    related_by_capture = (
        related_records.join(
            _capture_links(captures, related_records), "record_id", "left"
        )
        .groupBy(*columns(capture_id="nvl(capture_id, record_id)"))
        .agg(
            *columns(
                companion_uri="min(target_uri)",
                companion_date="min(date)",
                requests=f"sort_array(array_distinct(collect_list({record_struct}) FILTER (WHERE record_type = 'request')))",
                metadata=f"sort_array(array_distinct(collect_list({record_struct}) FILTER (WHERE record_type = 'metadata')))",
            )
        )
    )
    return (
        captures.withColumnRenamed("record_id", "capture_id")
        .join(related_by_capture, "capture_id", "full")
        .selectExpr(
            "capture_id",
            *alias_expressions(
                target_uri="nvl(target_uri, companion_uri)",
                date="try_cast(nvl(date, companion_date) AS timestamp_ntz)",
                response=f"struct({_RESPONSE_COLUMNS})",
                requests="nvl(requests, array())",
                metadata="nvl(metadata, array())",
            ),
        )
    )


def restore_pages(captures: DataFrame, with_html: bool = True) -> DataFrame:
    """Reconstruct the pages written by `write_pages`, resolving each revisit to its original response's payload.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the original's
    page id), `url` and, if `with_html` is set, `html`. A revisit whose response is missing has a null payload.
    """
    html_field = ", string(response.payload) AS html" if with_html else ""
    page_id_expr = r"try_cast(regexp_extract(string(get(metadata, 0).payload), 'page-id: (-?\\d+)') AS long)"
    pages = materialize(
        captures.where("response.record_type IS NOT NULL").selectExpr(
            *(
                "capture_id",
                "response.record_type",
                "response.refers_to",
                "target_uri",
                f"{page_id_expr} AS page_id",
            ),
            f"struct(response.payload_bytes AS bytes, response.payload_sha256 AS digest{html_field}) AS content",
        )
    )
    referenced_ids = (
        pages.where("record_type = 'revisit'")
        .selectExpr("refers_to AS capture_id")
        .distinct()
    )
    originals = (
        pages.where("record_type != 'revisit'")
        .join(referenced_ids, "capture_id")
        .dropDuplicates(["capture_id"])
    )
    originals = materialize(
        originals.selectExpr(
            "capture_id AS refers_to", "page_id AS original_id", "content AS original"
        )
    )
    revisits = pages.where("record_type = 'revisit'").join(
        originals, "refers_to", "left"
    )
    resolved = pages.where("record_type != 'revisit'").unionByName(
        revisits.withColumn("content", F.col("original")), allowMissingColumns=True
    )
    return resolved.selectExpr(
        *(
            "page_id",
            "content.bytes AS payload_bytes",
            "content.digest AS payload_digest",
            "record_type",
        ),
        *(
            "original_id AS refers_to",
            f"nullif(target_uri, '{_PLACEHOLDER_URL}') AS url",
            *["content.html"] * with_html,
        ),
    )


def _capture_links(captures: DataFrame, related_records: DataFrame) -> DataFrame:
    """Return `record_id` and `capture_id` for each direct or indirect link between a record and a capture."""
    record_refs = related_records.selectExpr(
        "record_id", "explode(concurrent_to) AS capture_id"
    )
    capture_refs = captures.selectExpr(
        "explode(concurrent_to) AS named", "record_id"
    ).toDF(*record_refs.columns)
    capture_ids = captures.selectExpr("record_id AS capture_id")
    direct = materialize(
        record_refs.join(capture_ids, "capture_id", "left_semi")
        .unionByName(capture_refs)
        .distinct()
    )
    metadata_refs = related_records.where("record_type = 'metadata'").selectExpr(
        "record_id", "explode(concurrent_to) AS via"
    )
    indirect = metadata_refs.join(
        direct.withColumnRenamed("record_id", "via"), "via"
    ).drop("via")
    return direct.unionByName(indirect)


def _transaction_expr(captured_at: datetime) -> str:
    """Build the SQL expression for a page's request, response and metadata records, as an array of binary values."""
    common_headers = {
        "WARC-Date": literal(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": "page.uri",
    }
    request_target = (
        "nvl(nullif(regexp_extract(page.uri, '^[^/]*//[^/?#]*(/[^#]*)'), ''), '/')"
    )
    host = "regexp_extract(page.uri, '^[^/]*//([^/?#]*)')"
    request = _record_expr(
        {
            "WARC-Type": "'request'",
            "WARC-Record-ID": _record_id_expr("request", "page"),
            **common_headers,
            "WARC-Concurrent-To": _record_id_expr("response", "page"),
            "Content-Type": "'application/http; msgtype=request'",
        },
        rf"concat('GET ', {request_target}, ' HTTP/1.1\r\nHost: ', {host}, '\r\n\r\n')",
    )
    response = _record_expr(
        {
            "WARC-Type": "if(is_revisit, 'revisit', 'response')",
            "WARC-Record-ID": _record_id_expr("response", "page"),
            **common_headers,
            "WARC-Payload-Digest": "concat('sha256:', digest)",
            "WARC-Profile": f"if(is_revisit, '{_REVISIT_PROFILE}', NULL)",
            "WARC-Refers-To": f"if(is_revisit, {_record_id_expr('response', 'original')}, NULL)",
            "WARC-Refers-To-Target-URI": "if(is_revisit, original.uri, NULL)",
            "Content-Type": "'application/http; msgtype=response'",
        },
        rf"concat({literal(_HTTP_RESPONSE_PREFIX)}, octet_length(html), '\r\n\r\n', if(is_revisit, '', html))",
    )
    metadata = _record_expr(
        {
            "WARC-Type": "'metadata'",
            "WARC-Record-ID": _record_id_expr("metadata", "page"),
            **common_headers,
            "WARC-Concurrent-To": _record_id_expr("response", "page"),
            "Content-Type": "'application/warc-fields'",
        },
        r"nvl(concat('page-id: ', page.id, '\r\n'), '')",
    )
    return f"array({request}, {response}, {metadata})"


def _record_expr(headers: dict[str, str], block: str) -> str:
    """Build the SQL expression for a WARC record from header and content block expressions, omitting null headers."""
    all_headers = headers | {"Content-Length": f"octet_length({block})"}
    header_lines = ", ".join(
        f"concat('{name}: ', {value})" for name, value in all_headers.items()
    )
    return (
        rf"binary(concat_ws('\r\n', 'WARC/1.1', {header_lines}, '', {block}, '', ''))"
    )


def _record_id_expr(record_type: str, page_col: str) -> str:
    """Build the SQL expression for a name-based UUID, so that task retries and revisits derive the same record id."""
    digest = (
        f"md5(concat_ws(' ', '{record_type}', digest, {page_col}.uri, {page_col}.id))"
    )
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
