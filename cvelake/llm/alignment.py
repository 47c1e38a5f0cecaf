"""Align two tokenizers over a corpus to transfer labels, logits or embeddings between their vocabularies.

A byte-level BPE (A) encodes the text with a leading space, while a SentencePiece model (B) adds that
space itself. Special tokens are treated as plain text. Token boundaries shared by both tokenizers split
the tokens into *groups*, and an A token and a B token with overlapping byte spans form a *link*.

Many groups are exact matches: one token on each side with the same bytes. The A id alone identifies such a pair,
so each task counts them in a dense vector sized to A's vocabulary. Only the remaining links are shuffled as pairs.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cvelake.functions.sql import columns
from cvelake.llm.arrays import (
    to_list_array,
    flatten_lists,
    iter_slices_by_bytes,
    sum_by_key,
)
from cvelake.llm.corpus import materialize, materialize_with_cleanup, select_id_and_text
from cvelake.llm.encoding import cache_per_worker
from cvelake.llm.token_links import TokenizerPair

# Each pair takes 17 bytes, which caps the broadcast at 34 MB.
MAX_IN_MEMORY_PAIRS = 2_000_000

_BATCH_BYTES = 2 << 20
_PAIRS_PER_TALLY = 1 << 20
_NUM_VECTOR_REDUCERS = 32
_SIZES_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long"


class TokenAligner:
    """Aligns a `tokenizers` tokenizer (A, a `.json` file) with a `sentencepiece` model (B, a `.model` file).

    A text yields no tokens if it is null or empty, or if either side's tokens don't reproduce it. Every row is
    counted, including duplicates and rows with a null id. A task holds a full text and its tokens in memory.
    Columns other than `doc_id` and `text` are ignored, and empty input produces no rows.
    """

    def __init__(self, spark: SparkSession, a_path: str, b_path: str):
        b_model = spark.sparkContext.broadcast(Path(b_path).read_bytes())
        self._tokenizers = cache_per_worker(
            spark, a_path, lambda a_model: TokenizerPair(a_model, b_model.value)
        )

    def count_links(self, documents: DataFrame) -> DataFrame:
        """Count the `links` per (`a_id`, `b_id`) pair. `is_best` marks the highest count per `b_id`, including ties."""

        def build_link_counts() -> DataFrame:
            schema = "by_a_id array<long>, pairs array<long>, links array<long>"
            partial_counts_df = materialize(
                select_id_and_text(documents)
                .select("text")
                .mapInArrow(partial(_tally, self._tokenizers), schema)
            )
            vectors_df = (
                partial_counts_df.filter("size(by_a_id) > 0")
                .select("by_a_id")
                .repartition(_NUM_VECTOR_REDUCERS)
            )
            exact_counts_df = vectors_df.mapInArrow(
                partial(_sum_count_vectors, self._tokenizers().twins),
                "pair long, links long",
            )
            # Tokens with the same bytes can also overlap partially, so a pair may appear on both sides of the union.
            grouped_by_pair = exact_counts_df.union(
                partial_counts_df.selectExpr("inline(arrays_zip(pairs, links))")
            ).groupBy("pair")
            id_exprs = dict(
                a_id="int(shiftright(pair, 32))", b_id=f"int(pair % {1 << 32})"
            )
            counts = materialize(
                grouped_by_pair.agg(*columns(**id_exprs, links="sum(links)")).drop(
                    "pair"
                )
            )
            max_counts_df = counts.groupBy("b_id").agg(*columns(highest="max(links)"))
            return counts.join(max_counts_df, "b_id").selectExpr(
                "a_id", "b_id", "links", "links = highest AS is_best"
            )

        return materialize_with_cleanup(documents.sparkSession, build_link_counts)

    def align(
        self,
        documents: DataFrame,
        counts: DataFrame,
        show_groups: Callable[[Column], Column] = lambda groups: groups,
        held_pairs: int = MAX_IN_MEMORY_PAIRS,
    ) -> DataFrame:
        """Return `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best`, `count_sum` and `groups` for each row.

        `counts` is the output of `count_links` on this or another corpus. `n_best` is the number of the row's
        links marked `is_best` there, and `count_sum` is the sum of the counts of all its links. `groups` has the
        format `a1,a2|b1;a3|b2,b3`; it is several times longer than the text, so `show_groups` can condense it.

        Up to `held_pairs` of the most frequent pairs are broadcast for map-side lookup. Only the remaining
        links are joined, which keeps hot keys from skewing the join.
        """
        pair_counts_df = counts.selectExpr(
            "shiftleft(bigint(a_id), 32) + b_id AS pair", "links", "is_best"
        )
        threshold = _compute_link_count_threshold(pair_counts_df, held_pairs)
        frequent_pairs = (
            pair_counts_df.filter(F.col("links") >= threshold).toArrow().sort_by("pair")
        )
        lookup = documents.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in frequent_pairs.columns]
        )
        schema = f"{_SIZES_SCHEMA}, n_best long, count_sum long, groups string, rare_pairs array<long>"
        aligned = select_id_and_text(documents).mapInArrow(
            partial(_align_batches, self._tokenizers, lookup), schema
        )
        aligned = aligned.select(
            *aligned.drop("groups").columns, show_groups(F.col("groups"))
        )
        if not threshold:
            return aligned.drop("rare_pairs")
        return materialize_with_cleanup(
            documents.sparkSession, partial(_join_rare_links, aligned, pair_counts_df)
        )


def _compute_link_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two that at most `max_pairs` link counts reach, or 0 if all pairs fit the limit."""
    cumulative_pairs = 0
    for bit_length, pair_count in sorted(
        counts.groupBy(F.length(F.bin("links"))).count().collect(), reverse=True
    ):
        cumulative_pairs += pair_count
        if cumulative_pairs > max_pairs:
            return 1 << bit_length
    return 0


def _join_rare_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    indexed_df = materialize(aligned.withColumn("row", F.monotonically_increasing_id()))
    rare_links_df = indexed_df.selectExpr("row", "explode(rare_pairs) AS pair").join(
        counts, "pair"
    )
    rare_totals_df = rare_links_df.groupBy("row").agg(
        *columns(more_best="count_if(is_best)", more_links="sum(links)")
    )
    total_columns = dict(
        n_best=F.expr("n_best + nvl(more_best, 0)"),
        count_sum=F.expr("count_sum + nvl(more_links, 0)"),
    )
    return (
        indexed_df.join(rare_totals_df, "row", "left")
        .withColumns(total_columns)
        .select(aligned.drop("rare_pairs").columns)
    )


def _tally(
    tokenizers: Callable[[], TokenizerPair], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's inexact pair counts in bounded chunks. The last row also has the exact-match count vector."""
    twins = tokenizers().twins
    empty = np.empty(0, np.int64)
    counts_by_a_id = np.zeros(len(twins), np.int64)
    pairs = empty
    counts = empty
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["text"], _BATCH_BYTES):
            links = tokenizers().link(batch["text"][row_slice])
            is_exact_match = links.is_one_to_one & (twins[links.a] == links.b)
            occurrences = links.occurrences
            counts_by_a_id += np.bincount(
                links.a, occurrences * is_exact_match, len(twins)
            ).astype(np.int64)
            inexact_indices = np.flatnonzero(~is_exact_match)
            encoded = pc.dictionary_encode(links.pairs[inexact_indices])
            slice_counts = np.bincount(
                encoded.indices, occurrences[inexact_indices]
            ).astype(np.int64)
            pairs, counts = sum_by_key(
                np.append(pairs, encoded.dictionary), np.append(counts, slice_counts)
            )
            if len(pairs) >= _PAIRS_PER_TALLY:
                yield _to_single_row_batch(by_a_id=empty, pairs=pairs, links=counts)
                pairs = counts = empty
    yield _to_single_row_batch(by_a_id=counts_by_a_id, pairs=pairs, links=counts)


def _to_single_row_batch(**lists: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in lists.items()
        }
    )


def _sum_count_vectors(
    twins: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(twins), np.int64)
    for batch in batches:
        totals += flatten_lists(batch["by_a_id"])[0].reshape(-1, len(twins)).sum(axis=0)
    a_ids = np.flatnonzero(totals)
    yield pa.record_batch({"pair": a_ids << 32 | twins[a_ids], "links": totals[a_ids]})


def _align_batches(
    tokenizers: Callable[[], TokenizerPair],
    lookup: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Append a sentinel that matches no pair and keeps every `searchsorted` index in bounds.
    lookup_pairs, counts, is_best = map(
        np.append, lookup.value, (np.iinfo(np.int64).max, 0, False)
    )
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["text"], _BATCH_BYTES):
            links = tokenizers().link(batch["text"][row_slice])
            encoded = pc.dictionary_encode(links.pairs)
            pairs = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy()
            positions = np.searchsorted(lookup_pairs, pairs)
            is_in_lookup = lookup_pairs[positions] == pairs
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    **links.sizes(),
                    "n_best": links.per_text(
                        (is_in_lookup & is_best[positions])[codes]
                    ),
                    "count_sum": links.per_text(
                        (is_in_lookup * counts[positions])[codes]
                    ),
                    "groups": tokenizers().groups(links).cast(pa.string()),
                    "rare_pairs": links.pairs_per_text(~is_in_lookup[codes]),
                }
            )
