"""Removing long repeated passages, found through longest previous factors in suffix order.

One suffix array of the corpus would shuffle many times its size. Instead, suffixes are dealt into
buckets so that all which share a long prefix meet (see `suffix_buckets`), and only what can matter
is sorted:

1. A bucket with one context holds no repeat, and is dropped by its hash alone.
2. Equal contexts are settled by their fingerprint. The first stands in for them from there on.
3. Where different contexts remain, their bytes are fetched and their suffixes sorted.
4. A bucket too large for a task is split by lengthening its cores, and goes through 2 and 3 again.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cvelake.functions.sql import columns, alias_expressions
from cvelake.llm.arrays import (
    to_list_array,
    to_string_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from cvelake.llm.corpus import materialize, materialize_with_cleanup, sanitize_text
from cvelake.llm.suffix_buckets import TEXT_KEY, WindowShape

MIN_LENGTH = 400
# Shorter than fifty words of prose, and longer than a stock phrase or a licence line.
PASSAGE_BYTES = 200
CONTEXTS_PER_BUCKET = 2048

_SPLIT_FANOUT = 18
_KEY_SCHEMA = "doc_id long, text_hash long"
_CONTEXT_SCHEMA = f"{_KEY_SCHEMA}, start long, windows int, lead int, bucket long"
_POSITION = "struct(doc_id, text_hash, start)"
_TRIMMED_TEXT_SCHEMA = (
    "struct<removed array<struct<start long, end long>>, kept binary>"
)


def find_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    contexts_per_bucket: int = CONTEXTS_PER_BUCKET,
) -> DataFrame:
    """For every row `doc_id`, `n_bytes`, the maximal `removed` byte spans and the `kept` UTF-8 bytes.

    A byte is removed if it lies in a string of `min_length` bytes that also starts at an earlier
    place: in a document with a smaller id, or further left in its own, overlaps included. Without
    `keep_first`, the earliest copy goes too. No string crosses documents.

    A null or short text loses nothing. Null ids count as the smallest, and different texts with one
    id are ordered by their hash. Rows that are equal in id and text are one document.
    """
    spans = _repeated_spans(documents, min_length, keep_first, contexts_per_bucket)
    cut = (
        _with_text_key(documents)
        .join(spans, TEXT_KEY, "left")
        .select("row.doc_id", "text", _remove_spans_column(whole_characters=False))
    )
    return cut.selectExpr(
        "bigint(doc_id) AS doc_id", "bigint(octet_length(text)) AS n_bytes", "cut.*"
    )


def audit_and_deduplicate(
    documents: DataFrame, audit_length: int, min_length: int
) -> DataFrame:
    """How repetitive each row is, next to what deduplication leaves of it, for one shuffle of the texts.

    The columns of `find_repeats` cover every copy of a string of `audit_length` bytes, first ones
    included. They are followed by the `later_copies` of `min_length` bytes and the `text` without
    those, cut as in `drop_repeats`. A row that loses everything stays, and a null text becomes empty.
    """
    every = _repeated_spans(documents, audit_length, False, CONTEXTS_PER_BUCKET)
    later = _repeated_spans(
        documents, min_length, True, CONTEXTS_PER_BUCKET
    ).withColumnRenamed("spans", "later")
    joined = (
        _with_text_key(documents)
        .join(every, TEXT_KEY, "left")
        .join(later, TEXT_KEY, "left")
    )
    deduplicated = _remove_spans_column(whole_characters=True, spans="later").alias(
        "rest"
    )
    return joined.select(
        "row.doc_id", "text", _remove_spans_column(whole_characters=False), deduplicated
    ).selectExpr(
        *alias_expressions(
            doc_id="bigint(doc_id)", n_bytes="bigint(octet_length(text))"
        ),
        "cut.*",
        *alias_expressions(later_copies="rest.removed", text="string(rest.kept)"),
    )


def drop_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    length_column: str | None = None,
) -> DataFrame:
    """The rows with all their columns, and `text` without what `find_repeats` removes.

    A character that is partly removed goes whole, and a row that loses all its text is dropped.
    In a row that loses some, the `length_column` is set to the number of characters left.
    """
    spans = _repeated_spans(documents, min_length, keep_first, CONTEXTS_PER_BUCKET)
    joined = _with_text_key(documents).drop("text").join(spans, TEXT_KEY, "left")
    touched = joined.withColumn(
        "text", sanitize_text(F.expr("if(spans IS NULL, '', row.text)"))
    )
    # The generator keeps the filter from getting its own copy of the cut, and each task a second Python worker.
    cut = touched.select(
        "row",
        F.explode(F.array(_remove_spans_column(whole_characters=True))).alias("cut"),
    )
    cut = cut.filter("size(cut.removed) = 0 OR length(cut.kept) > 0")
    rest = F.col("cut.kept").cast("string")
    shortened = F.col("row").withField("text", rest)
    if length_column in documents.columns:
        shortened = shortened.withField(
            length_column, F.length(rest).cast(documents.schema[length_column].dataType)
        )
    return cut.select(
        F.when(F.size("cut.removed") > 0, shortened)
        .otherwise(F.col("row"))
        .alias("row")
    ).select("row.*")


def _with_text_key(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        sanitize_text().alias("text"),
        F.struct("*").alias("row"),
    )


def _repeated_spans(
    documents: DataFrame, length: int, keep_first: bool, contexts_per_bucket: int
) -> DataFrame:
    """For each text with repeats, a list of `spans` that may overlap."""
    if length < 1 or contexts_per_bucket < 1:
        raise ValueError(
            "the length of a repeat and the size of a bucket must be positive"
        )
    find = partial(_find_spans, documents, length, keep_first, contexts_per_bucket)
    return materialize_with_cleanup(documents.sparkSession, find)


def _find_spans(
    documents: DataFrame, length: int, keep_first: bool, contexts_per_bucket: int
) -> DataFrame:
    texts = _with_text_key(documents).drop("row")
    shape = WindowShape(length, 3 * length // 4)
    every = materialize(
        texts.mapInArrow(
            shape.cut_contexts, f"{_CONTEXT_SCHEMA}, fingerprint long, repeats int"
        )
    )
    spans = [
        _contexts_to_spans(
            every.filter("repeats > 1"),
            "windows" if keep_first else "0",
            "windows * repeats",
            length,
        )
    ]
    contexts = materialize(
        every.drop("repeats").join(_non_singleton_buckets(every), "bucket", "left_semi")
    )
    while True:
        distinct = _deduplicate_contexts(contexts)
        spans.append(
            _contexts_to_spans(
                _copies(contexts, distinct, keep_first), "0", "windows", length
            )
        )
        mixed = distinct.join(_non_singleton_buckets(distinct), "bucket").drop(
            "fingerprint", "is_copied"
        )
        mixed = materialize(
            mixed if "flanks" in mixed.columns else _with_flanks(mixed, texts, shape)
        )
        fitting = (
            mixed.filter(F.col("size") <= contexts_per_bucket)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        sort = partial(shape.find_repeats, keep_first=keep_first)
        spans.append(fitting.mapInArrow(sort, f"{_KEY_SCHEMA}, start long, end long"))
        crowded = mixed.filter(F.col("size") > contexts_per_bucket)
        if crowded.isEmpty():
            listed = columns(spans="collect_list(struct(start, end))")
            return reduce(DataFrame.union, spans).groupBy(*TEXT_KEY).agg(*listed)
        wider_core = WindowShape(length, shape.reach // _SPLIT_FANOUT)
        contexts = _split_contexts(crowded, shape.reach, wider_core.reach)
        shape = wider_core


def _contexts_to_spans(
    contexts: DataFrame, first_window: str, end_window: str, length: int
) -> DataFrame:
    bounds = alias_expressions(
        start=f"start + {first_window}", end=f"start + {end_window} + {length - 1}"
    )
    return contexts.selectExpr(*TEXT_KEY, *bounds)


def _non_singleton_buckets(contexts: DataFrame) -> DataFrame:
    return materialize(
        contexts.groupBy("bucket").agg(*columns(size="count(*)")).filter("size > 1")
    )


def _deduplicate_contexts(contexts: DataFrame) -> DataFrame:
    others = [
        name
        for name in contexts.columns
        if name not in (*TEXT_KEY, "start", "bucket", "fingerprint")
    ]
    extremes = contexts.groupBy("bucket", "fingerprint").agg(
        F.min(F.struct(*TEXT_KEY, "start", *others)).alias("first"),
        *columns(last=f"max({_POSITION})"),
    )
    firsts = extremes.select("bucket", "fingerprint", "first.*", "last")
    return materialize(
        firsts.selectExpr("* EXCEPT (last)", f"{_POSITION} != last AS is_copied")
    )


def _copies(contexts: DataFrame, distinct: DataFrame, keep_first: bool) -> DataFrame:
    originals = distinct.filter("is_copied").selectExpr(
        "bucket", "fingerprint", f"{_POSITION} AS original"
    )
    copies = contexts.join(originals, ["bucket", "fingerprint"])
    return copies.filter(f"{_POSITION} != original") if keep_first else copies


def _with_flanks(
    contexts: DataFrame, texts: DataFrame, shape: WindowShape
) -> DataFrame:
    listed = columns(
        contexts="collect_list(struct(start, windows, lead, bucket, size))"
    )
    requests = texts.join(contexts.groupBy(*TEXT_KEY).agg(*listed), TEXT_KEY)
    return requests.mapInArrow(
        shape.read_flanks, f"{_CONTEXT_SCHEMA}, size long, flanks binary"
    )


def _split_contexts(contexts: DataFrame, reach: int, new_reach: int) -> DataFrame:
    """Cut contexts into parts by how far their windows lead the core.

    All windows of a part cover `left` and `right` more bytes around the core, which become part
    of it. Equal windows still meet, and with no reach left only equal ones do.
    """
    width, added = new_reach + 1, reach - new_reach
    parts = contexts.selectExpr(
        "*",
        f"explode(sequence((lead - windows + 1) div {width}, lead div {width})) AS part",
    )
    measured = parts.selectExpr(
        "*",
        *alias_expressions(
            most_lead=f"int(least(lead, part * {width} + {new_reach}))",
            least_lead=f"int(greatest(lead - windows + 1, part * {width}))",
            left=f"int(least(part * {width}, {added}))",
            right=f"{added} - left",
            new_flanks=f"""concat(
                substr(flanks, lead - most_lead + 1, most_lead - left),
                substr(flanks, lead + right + 1, {reach} - least_lead - right))""",
        ),
    )
    return measured.selectExpr(
        *TEXT_KEY,
        *alias_expressions(
            start="start + lead - most_lead",
            windows="most_lead - least_lead + 1",
            lead="most_lead - left",
            bucket=f"xxhash64(bucket, part, substr(flanks, lead - left + 1, {added}))",
            fingerprint="xxhash64(bucket, most_lead, new_flanks)",
            flanks="new_flanks",
        ),
    )


def _remove_spans_column(whole_characters: bool, spans: str = "spans") -> Column:
    @F.arrow_udf(_TRIMMED_TEXT_SCHEMA)
    def cut(texts: pa.Array, listed: pa.Array) -> pa.Array:
        return _remove_spans(texts, listed, whole_characters)

    return cut("text", spans).alias("cut")


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    data, offsets = flatten_bytes(texts)
    owners = offsets_to_row_indices(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        np.sort(offsets[owners] + side.to_numpy()) for side in spans.flatten().flatten()
    )
    if whole_characters:
        continues = np.append(data >> 6 == 2, False)
        for _ in range(3):
            starts = starts - continues[starts]
            ends = ends + continues[ends]
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = (starts[1:] > ends[:-1]) | (owners[1:] != owners[:-1])
    starts, ends, owners = starts[is_gap[:-1]], ends[is_gap[1:]], owners[is_gap[:-1]]

    stretches = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(stretches)) % 2 == 0, stretches)]
    span_offsets = np.searchsorted(owners, np.arange(len(offsets)))
    kept = to_string_array(
        kept_bytes,
        offsets - lengths_to_offsets(row_sums(ends - starts, span_offsets)),
        pa.large_binary(),
    )
    removed = pa.StructArray.from_arrays(
        [starts - offsets[owners], ends - offsets[owners]], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [to_list_array(removed, span_offsets), kept.cast(pa.binary())],
        ["removed", "kept"],
    )
