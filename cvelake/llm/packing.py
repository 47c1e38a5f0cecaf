"""Pack documents into a near-minimal number of training sequences, splitting only those longer than a sequence.

Spark splits documents into chunks and counts them by length. A packing plan built from these counts reserves
numbered slots for each length. Spark then ranks the chunks within each length and joins them to their slots.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cvelake.functions.sql import columns, literals
from cvelake.llm.arrays import (
    to_list_array,
    crc32_of_lists,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_slices_by_bytes,
)
from cvelake.llm.corpus import materialize, select_id_and_text
from cvelake.llm.encoding import BATCH_BYTES, BatchEncoder, make_encoder_loader
from cvelake.llm.packing_plan import (
    GROUPINGS,
    Groupings,
    PackingPattern,
    plan_sequences,
)
from cvelake.operators.sizing import shuffle_partitions

SEQUENCE_LENGTH = 2048

_STRIPES_PER_PARTITION = 8
_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, token_ids array<int>"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def split_into_chunks(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    checksums: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the result into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `token_ids` for each chunk. A null or empty text produces
    one chunk containing only `end_id`. Duplicate rows and null ids are processed like any other row.
    If `checksums` is set, the same pass adds `ids_crc32` so that readers can verify the token ids.
    """
    encoder = make_encoder_loader(documents.sparkSession, tokenizer_path)
    chunk_fn = partial(
        _chunk_batches,
        encoder=encoder,
        capacity=capacity,
        end_id=end_id,
        checksums=checksums,
    )
    return select_id_and_text(documents).mapInArrow(
        chunk_fn, f"{_CHUNKS_SCHEMA}, ids_crc32 long" if checksums else _CHUNKS_SCHEMA
    )


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    groupings: Groupings = GROUPINGS,
) -> DataFrame:
    """Assign each chunk a `sequence_id` (contiguous from 0) and an `offset` within that sequence.

    Chunks of equal length are assigned to slots in an order determined by `doc_id` and `piece`. Only the
    counts per length are collected to the driver. Both broadcasts are bounded: the slots by `capacity` and
    `groupings`, and the stripe offsets by `capacity` and the number of partitions.
    """
    spark = chunks_df.sparkSession
    row_struct = F.struct(chunks_df.drop("sequence_id", "offset")["*"]).alias("row")
    staged_df = materialize(
        chunks_df.select(
            "length", F.xxhash64("doc_id", "piece").alias("order"), row_struct
        )
    )
    length_counts = dict(
        staged_df.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    slot_ranges = np.array(
        list(_iter_slot_ranges(plan_sequences(length_counts, capacity, groupings))),
        np.int64,
    )
    slots_df = spark.createDataFrame(
        pa.table(list(slot_ranges.reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS)
    )
    joined_df = _rank_by_length(staged_df, length_counts).join(
        F.broadcast(slots_df), "length"
    )
    return joined_df.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids`, plus the `doc_ids` and `offsets` needed for attention masks."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        *columns(parts="sort_array(collect_list(struct(offset, doc_id, token_ids)))")
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "flatten(parts.token_ids) AS token_ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _rank_by_length(chunks_df: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each length. Frequent lengths are salted into stripes ranked in parallel."""
    rows_per_stripe = max(
        sum(length_counts.values())
        / (_STRIPES_PER_PARTITION * shuffle_partitions(chunks_df)),
        1,
    )
    stripe_counts = literals(
        ceil(length_counts.get(length, 1) / rows_per_stripe)
        for length in range(max(length_counts, default=0) + 1)
    )
    striped_df = chunks_df.selectExpr(
        "*", f"pmod(order, array({stripe_counts})[int(length)]) AS stripe"
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - F.col("count")
    stripe_offsets_df = (
        striped_df.groupBy("length", "stripe")
        .count()
        .select("length", "stripe", preceding_count.alias("before"))
    )
    stripe_window = Window.partitionBy("length", "stripe").orderBy("order")
    numbered_df = striped_df.withColumn("number", F.row_number().over(stripe_window))
    return numbered_df.join(
        F.broadcast(stripe_offsets_df), ["length", "stripe"]
    ).withColumn("rank", F.expr("before + number - 1"))


def _iter_slot_ranges(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk ranks and the position of the first slot for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in sorted(pattern.pieces.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * pattern.sequences, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * pattern.sequences
            offset += per_sequence * length
        sequence_id += pattern.sequences


def _chunk_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], BatchEncoder],
    capacity: int,
    end_id: int,
    checksums: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["text"], BATCH_BYTES):
            token_ids, offsets = flatten_lists(
                encoder().ids(batch["text"][row_slice], end_id)
            )
            n_chunks = -(-np.diff(offsets) // capacity)
            doc_indices = offsets_to_row_indices(lengths_to_offsets(n_chunks))
            chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            chunk_offsets = np.append(
                offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
            )
            chunks = pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "token_ids": to_list_array(token_ids, chunk_offsets),
                }
            )
            yield (
                chunks.append_column("ids_crc32", crc32_of_lists(chunks["token_ids"]))
                if checksums
                else chunks
            )
