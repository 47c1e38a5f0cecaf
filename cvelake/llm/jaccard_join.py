"""Near-duplicate detection using a self-join on the Jaccard similarity of word n-grams.

1. Deduplicate identical texts, keeping one representative for all copies.
2. Use an LSH forest to find texts that share a trie node at the depth required by the target recall.
   Only these candidates continue, so the remaining label digits are never computed for other texts.
3. Prune and group the candidates. Shingles unique to one candidate can only lower its similarity, so
   texts with too many are dropped, e.g. those that share only boilerplate. Texts that differ only in
   unique shingles, e.g. instances of a template, have the same *shape* and share one representative.
   Both steps are exact. Boilerplate can still produce oversized nodes, where prefix filtering is used:
   texts are paired only if they share one of their rarest shingles, which holds for every linked pair
   (Bayardo et al., "Scaling Up All Pairs", 2007).
4. Partition the shapes into *cells* of bounded size, mostly co-locating near duplicates. A *tile* is
   a host cell plus a bounded batch of the smaller cells that share a node with it. Each pair of texts
   belongs to at most one tile.
5. In each tile, search the tries bottom-up and verify candidate pairs against their actual shingles.
   Tiles emit one count and one edge per text, so no stage materializes all pairs of a cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cvelake.functions.sql import columns
from cvelake.llm.arrays import (
    to_string_array,
    flatten_bytes,
    offsets_to_row_indices,
    iter_slices_by_bytes,
)
from cvelake.llm.corpus import materialize, select_id_and_text
from cvelake.llm.lsh_forest import DIGIT_BYTES, LshForest
from cvelake.llm.words import factorize_rows, split_words, word_ngrams
from cvelake.operators.components import (
    connected_components,
    local_connected_components,
)

_SIGNATURE_BATCH_BYTES = 2 << 20
_SHINGLES_PER_MATMUL = 8192
_TILE_RESULT_SCHEMA = "doc_id long, text_key binary, n_links long, root long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Link criteria, target recall for pairs exactly at the threshold, and size limits for cells and nodes."""

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.99999
    forest: LshForest = LshForest()
    cell_texts: int = 512
    cell_shingles: int = 400_000
    crowded_from: int = 8

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    @property
    def shortest_prefix(self) -> int:
        return self.forest.shortest_prefix(self.threshold, self.target_recall)


def jaccard_join(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id`, `n_links` and `copy_of` for every row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the threshold.
    `n_links` is the number of other rows linked to a row, including exact copies and duplicate rows.
    `class_id` is the minimum id in its connected component, and `copy_of` the minimum id with the same text.

    Words are split on ASCII whitespace and compared exactly. A text shorter than one shingle is
    treated as a single shingle. Rows with no words or a null id have no links. Clusters are identified
    by id, so reusing an id for different texts can merge their clusters.
    """
    keyed_df = select_id_and_text(documents).withColumn(
        "text_key", F.unhex(F.sha2("text", 224))
    )
    prefix_signature = _compute_signature(similarity, similarity.shortest_prefix).alias(
        "signed"
    )
    signatures_df = materialize(
        keyed_df.select("doc_id", "text_key", prefix_signature).select(
            "doc_id", "text_key", "signed.*"
        )
    )
    distinct_texts_df = materialize(
        signatures_df.filter("doc_id IS NOT NULL AND shingles > 0")
        .groupBy("text_key")
        .agg(
            *columns(
                doc_id="min(doc_id)",
                copies="count(*)",
                shingles="first(shingles)",
                labels="first(labels)",
            )
        )
    )
    leaves_df = _find_candidate_leaves(distinct_texts_df, similarity)
    candidate_keys_df = distinct_texts_df.drop("labels").join(
        leaves_df, "doc_id", "left_semi"
    )
    candidates_df = keyed_df.join(
        candidate_keys_df, ["doc_id", "text_key"]
    ).dropDuplicates(["doc_id", "text_key"])
    links_df = _compute_similarity_links(
        materialize(
            candidates_df.withColumn("set", _fingerprint_shingle_set(similarity))
        ),
        leaves_df,
        similarity,
    )
    linked_texts_df = (
        distinct_texts_df.join(links_df, "text_key", "left")
        .filter("copies > 1 OR links > 0")
        .selectExpr(
            "text_key",
            "doc_id AS first",
            "nvl(root, doc_id) AS root",
            "copies - 1 + nvl(links, 0) AS links",
        )
    )
    return signatures_df.join(
        materialize(linked_texts_df), "text_key", "left"
    ).selectExpr(
        "doc_id",
        "nvl2(doc_id, nvl(root, doc_id), NULL) AS class_id",
        "nvl2(doc_id, nvl(links, 0), 0) AS n_links",
        "nvl2(doc_id, nvl(first, doc_id), NULL) AS copy_of",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the minimum id in their cluster or a null id, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    aggregations = columns(stays="any(doc_id = class_id)", rows="count(*)")
    id_stats_df = (
        jaccard_join(documents, similarity).groupBy("doc_id").agg(*aggregations)
    )
    duplicate_ids_df = materialize(id_stats_df.filter("NOT stays OR rows > 1"))
    deduplicated_df = documents.join(
        duplicate_ids_df.filter("stays"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return (
        documents.join(duplicate_ids_df, "doc_id", "left_anti")
        .unionByName(deduplicated_df)
        .to(documents.schema)
    )


def _compute_signature(similarity: SimilarityConfig, digits: int) -> Column:
    @F.arrow_udf("struct<labels binary, shingles long>")
    def signature_udf(texts: pa.Array) -> pa.Array:
        slices = iter_slices_by_bytes(texts, _SIGNATURE_BATCH_BYTES)
        signatures = (
            similarity.forest.sign(texts[row_slice], similarity.shingle_words, digits)
            for row_slice in slices
        )
        labels, shingle_counts = map(np.concatenate, zip(*signatures))
        packed_labels = to_string_array(
            labels.ravel(),
            np.arange(len(labels) + 1) * labels.shape[1],
            pa.large_binary(),
        )
        return pa.StructArray.from_arrays(
            [packed_labels.cast(pa.binary()), shingle_counts], ["labels", "shingles"]
        )

    return signature_udf("text")


def _find_candidate_leaves(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `node`, `doc_id` and the node's `lowest` id and `size` for shortest-prefix nodes with multiple texts."""
    prefix_bytes = DIGIT_BYTES * similarity.shortest_prefix
    starts = range(1, similarity.forest.trees * prefix_bytes, prefix_bytes)
    node_exprs = ", ".join(
        f"xxhash64({start}, substr(labels, {start}, {prefix_bytes}))"
        for start in starts
    )
    return _filter_shared_nodes(
        texts.selectExpr("doc_id", f"explode(array({node_exprs})) AS node")
    )


def _filter_shared_nodes(leaves_df: DataFrame) -> DataFrame:
    shared_nodes_df = (
        leaves_df.groupBy("node")
        .agg(*columns(lowest="min(doc_id)", size="count(*)"))
        .filter("size > 1")
    )
    return materialize(leaves_df.join(materialize(shared_nodes_df), "node"))


def _split_oversized_nodes(
    leaves_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replace oversized nodes in `leaves_df` with nodes keyed by the rarest shingles of their texts.

    This is prefix filtering. At most a fraction `1 - threshold` of a text's shingles can be missing from a
    linked text. Under a global shingle order, their first shared shingle is therefore within that many
    positions, plus one, of the start of each text's set.
    """
    leaves_df = _filter_shared_nodes(leaves_df.select("node", "doc_id"))
    is_oversized = F.col("size") >= similarity.crowded_from
    if leaves_df.filter(is_oversized).isEmpty():
        return leaves_df
    oversized_node_texts_df = texts.join(
        leaves_df.filter(is_oversized).select("doc_id").distinct(), "doc_id"
    )
    explode_args = (
        partial(_explode_distinct_shingles, similarity=similarity),
        "doc_id long, holder long, shingles long, node long",
    )
    shared_shingles_df = _filter_shared_nodes(
        materialize(
            oversized_node_texts_df.selectExpr(
                "doc_id", "xxhash64(text_key) AS holder", "text"
            )
        ).mapInArrow(*explode_args)
    )
    # Rank from the most frequent shingle, because shingles unique to one text have already been filtered out.
    frequency_rank = F.row_number().over(
        Window.partitionBy("holder").orderBy(F.desc("size"), "node")
    )
    numerator, denominator = similarity.ratio
    rarest_shingles_df = shared_shingles_df.withColumn("place", frequency_rank).filter(
        f"{denominator} * place >= {numerator} * shingles"
    )
    return materialize(
        leaves_df.filter(~is_oversized).union(
            rarest_shingles_df.select(leaves_df.columns)
        )
    )


def _explode_distinct_shingles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text and distinct shingle, with the text's distinct shingle count."""
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["text"], _SIGNATURE_BATCH_BYTES):
            hashes, offsets = similarity.forest.shingles(
                batch["text"][row_slice], similarity.shingle_words
            )
            shingle_sets = [
                np.unique(text_hashes)
                for text_hashes in np.split(hashes.view(np.int64), offsets[1:-1])
            ]
            counts_batch = (
                batch[row_slice]
                .drop_columns("text")
                .append_column("shingles", pa.array(map(len, shingle_sets), pa.int64()))
            )
            text_indices = np.repeat(
                np.arange(len(shingle_sets)), counts_batch["shingles"]
            )
            yield counts_batch.take(text_indices).append_column(
                "node", pa.array(np.concatenate(shingle_sets))
            )


def _compute_similarity_links(
    members: DataFrame, leaves_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each linked text's `text_key`, cluster `root` and number of `links` to rows with a different text."""
    shape_keys_df = materialize(_compute_shape_keys(members, similarity))
    shape_groups_df = shape_keys_df.groupBy("shape").agg(
        *columns(first="min(struct(doc_id, text_key, shingles))", rows="sum(copies)")
    )
    shapes_df = materialize(shape_groups_df.select("shape", "first.*", "rows"))
    labels = _compute_signature(similarity, similarity.forest.depth)["labels"]
    representatives_df = (
        members.select("text_key", "text")
        .join(shapes_df.drop("shape"), "text_key")
        .withColumn("labels", labels)
    )
    leaves_df = _split_oversized_nodes(
        leaves_df.join(shapes_df, "doc_id", "left_semi"), representatives_df, similarity
    )
    cells_df = _cells(
        leaves_df,
        shapes_df.groupBy("doc_id").agg(*columns(shingles="sum(shingles)")),
        similarity,
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile.combine_chunks().to_batches()[0], similarity)

    tiles = (
        representatives_df.join(cells_df, "doc_id")
        .join(_assign_tiles_to_cells(leaves_df, cells_df), "cell")
        .groupBy("host", "batch")
    )
    verified_df = materialize(tiles.applyInArrow(verify, _TILE_RESULT_SCHEMA))
    inter_shape_links_df = verified_df.groupBy("text_key").agg(
        *columns(outward="sum(n_links)")
    )
    roots_df = connected_components(verified_df, "doc_id", "root").withColumnRenamed(
        "node", "doc_id"
    )
    shape_results_df = shapes_df.join(inter_shape_links_df, "text_key", "left").join(
        roots_df, "doc_id", "left"
    )
    numerator, denominator = similarity.ratio
    intra_shape_links_expr = f"if({denominator} * (shape.size - shape.unshared) >= {numerator} * (shape.size + shape.unshared), rows - copies, 0)"
    return (
        shape_keys_df.join(
            shape_results_df.selectExpr(
                "shape", "rows", "outward", "nvl(root, doc_id) AS root"
            ),
            "shape",
        )
        .selectExpr(
            "text_key", "root", f"{intra_shape_links_expr} + nvl(outward, 0) AS links"
        )
        .filter("links > 0")
    )


def _compute_shape_keys(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the texts that can still reach the threshold, each with its `shape` grouping key.

    The key holds the distinct shingle count, the count of shingles unique to the text, and a digest of the rest.
    """
    keyed_df = members.withColumn("holder", F.xxhash64("text_key"))
    find_owners = partial(_find_shingle_owners, similarity=similarity)
    owners_df = keyed_df.select("text", "holder").mapInArrow(
        find_owners, "shingle long, holder long"
    )
    unshared_shingles_df = (
        owners_df.groupBy("shingle")
        .agg(*columns(holder="if(count(*) = 1, min(holder), NULL)"))
        .dropna()
    )
    unshared_stats_df = unshared_shingles_df.groupBy("holder").agg(
        *columns(unshared="count(*)", own_digest="bit_xor(shingle)")
    )
    shape_expr = "struct(set.size, nvl(unshared, 0) AS unshared, set.digest ^ nvl(own_digest, 0) AS shared) AS shape"
    shape_keys_df = keyed_df.join(unshared_stats_df, "holder", "left").selectExpr(
        "text_key", "doc_id", "copies", "shingles", shape_expr
    )
    numerator, denominator = similarity.ratio
    return shape_keys_df.filter(
        f"{denominator} * (shape.size - shape.unshared) >= {numerator} * shape.size"
    )


def _fingerprint_shingle_set(similarity: SimilarityConfig) -> Column:
    """Return a struct column with each text's distinct shingle count and the XOR of those shingles' hashes."""

    def compute_fingerprints(texts: pa.Array) -> pa.StructArray:
        hashes, offsets = similarity.forest.shingles(texts, similarity.shingle_words)
        shingle_sets = [
            np.unique(text_hashes)
            for text_hashes in np.split(hashes.view(np.int64), offsets[1:-1])
        ]
        fields = [len(shingle_set) for shingle_set in shingle_sets], [
            np.bitwise_xor.reduce(shingle_set) for shingle_set in shingle_sets
        ]
        return pa.StructArray.from_arrays(fields, ["size", "digest"])

    @F.arrow_udf("struct<size long, digest long>")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_fingerprints(texts[row_slice])
                for row_slice in iter_slices_by_bytes(texts, _SIGNATURE_BATCH_BYTES)
            ]
        )

    return fingerprint_udf("text")


def _find_shingle_owners(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct shingles of each batch slice with their `holder`, or null if multiple texts contain them."""
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["text"], _SIGNATURE_BATCH_BYTES):
            hashes, offsets = similarity.forest.shingles(
                batch["text"][row_slice], similarity.shingle_words
            )
            occurrences = pa.table(
                {
                    "shingle": hashes.view(np.int64),
                    "by": batch["holder"][row_slice].take(
                        offsets_to_row_indices(offsets)
                    ),
                }
            )
            owner_bounds = occurrences.group_by("shingle", use_threads=False).aggregate(
                [("by", "min"), ("by", "max")]
            )
            owner = pc.if_else(
                pc.equal(owner_bounds["by_min"], owner_bounds["by_max"]),
                owner_bounds["by_min"],
                None,
            )
            yield from pa.table(
                {"shingle": owner_bounds["shingle"], "holder": owner}
            ).to_batches()


def _cells(
    leaves_df: DataFrame, sizes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign texts to cells, returning `doc_id`, `cell` and the cell's `load` (at most 1).

    Texts are grouped by the minimum id they share a node with. Oversized groups are hash-partitioned.
    """
    leaders_df = materialize(
        leaves_df.groupBy("doc_id")
        .agg(*columns(leader="min(lowest)"))
        .join(sizes, "doc_id")
    )
    total_load_expr = f"greatest(count(*) / {similarity.cell_texts}, sum(shingles) / {similarity.cell_shingles})"
    loads_df = leaders_df.join(
        materialize(leaders_df.groupBy("leader").agg(*columns(total=total_load_expr))),
        "leader",
    )
    cell_expr = "xxhash64(leader, pmod(xxhash64(doc_id), ceil(total))) AS cell"
    return materialize(
        loads_df.selectExpr("doc_id", cell_expr, "total / ceil(total) AS load")
    )


def _assign_tiles_to_cells(leaves_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Return one row per cell and tile, with tiles keyed by `host` and `batch`. Each host is paired with itself once."""
    node_cells_df = materialize(
        leaves_df.join(cells_df, "doc_id").select("node", "cell", "load").distinct()
    )
    cell_pairs_df = node_cells_df.join(
        node_cells_df.toDF("node", "host", "host_load"), "node"
    )
    ordered_pairs_df = cell_pairs_df.filter(
        "load < host_load OR load = host_load AND cell <= host"
    ).select("host", "cell", "load")
    preceding_load = F.sum("load").over(
        Window.partitionBy("host").orderBy("cell")
    ) - F.col("load")
    batched_pairs_df = ordered_pairs_df.distinct().select(
        "host", F.floor(preceding_load).alias("batch"), F.col("cell").alias("guest")
    )
    tile_cells_df = batched_pairs_df.selectExpr(
        "*", "explode(array(host, guest)) AS cell"
    )
    return tile_cells_df.groupBy("host", "batch", "cell").agg(
        *columns(is_guest="any(cell = guest)")
    )


def _verify_tile(tile: pa.RecordBatch, similarity: SimilarityConfig) -> pa.Table:
    """Return each linked text's link count and the minimum id of its connected component within the tile."""
    tile = tile.sort_by("doc_id")
    doc_ids, cells, row_counts = (
        tile[name].to_numpy() for name in ("doc_id", "cell", "rows")
    )
    left = np.flatnonzero(cells == tile["host"].to_numpy())
    right = np.flatnonzero(tile["is_guest"])
    text_indices, shingles = _build_shingle_sets(tile["text"], similarity.shingle_words)
    sizes = np.bincount(text_indices, minlength=len(doc_ids))
    numerator, denominator = similarity.ratio

    left_sizes = sizes[left, None]
    right_sizes = sizes[right]
    candidate_mask = denominator * np.minimum(
        left_sizes, right_sizes
    ) >= numerator * np.maximum(left_sizes, right_sizes)
    candidate_mask &= (cells[left, None] != cells[right]) | (left[:, None] < right)
    labels = flatten_bytes(tile["labels"])[0].reshape(len(doc_ids), -1)
    is_linked = similarity.forest.matching_pairs(
        labels, left, right, candidate_mask, similarity.shortest_prefix
    )
    left_matched = is_linked.any(axis=1)
    right_matched = is_linked.any(axis=0)
    left = left[left_matched]
    right = right[right_matched]
    is_linked = is_linked[np.ix_(left_matched, right_matched)]
    intersection_sizes = _compute_intersection_sizes(
        text_indices, shingles, left, right
    )
    is_linked &= denominator * intersection_sizes >= numerator * (
        sizes[left, None] + sizes[right] - intersection_sizes
    )

    n_links = np.zeros(len(doc_ids), np.int64)
    n_links[left] += is_linked @ row_counts[right]
    n_links[right] += row_counts[left] @ is_linked
    left_indices, right_indices = np.nonzero(is_linked)
    roots = doc_ids[
        local_connected_components(
            len(doc_ids), left[left_indices], right[right_indices]
        )
    ]
    result = pa.table(
        {
            "doc_id": doc_ids,
            "text_key": tile["text_key"],
            "n_links": n_links,
            "root": roots,
        }
    )
    return result.filter(n_links > 0)


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, shingle id) pairs sorted by shingle. Ids come from the exact words, not hashes."""
    ngrams, offsets = word_ngrams(split_words(texts), shingle_words, pad_short=True)
    pairs = np.sort(
        factorize_rows(ngrams).astype(np.int64) << 32 | offsets_to_row_indices(offsets)
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs.astype(np.int32), pairs >> 32


def _compute_intersection_sizes(
    text_indices: np.ndarray, shingles: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count shared shingles per pair by multiplying the two sides' incidence matrices, skipping unshared shingles."""
    is_selected = np.zeros(text_indices.max() + 1, bool)
    is_selected[left] = is_selected[right] = True
    text_indices, shingles = (
        text_indices[is_selected[text_indices]],
        shingles[is_selected[text_indices]],
    )
    is_shared = np.bincount(shingles) > 1
    text_indices = text_indices[is_shared[shingles]]
    shingles = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    n_shared = is_shared.sum()
    for start in range(0, n_shared, _SHINGLES_PER_MATMUL):
        block = slice(*np.searchsorted(shingles, [start, start + _SHINGLES_PER_MATMUL]))
        incidence = np.zeros(
            (len(is_selected), min(n_shared - start, _SHINGLES_PER_MATMUL)), np.float32
        )
        incidence[text_indices[block], shingles[block] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes
