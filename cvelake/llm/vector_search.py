"""Exact top-k inner product search, pruned with segment means and standard deviations.

If two vectors are split into segments of `n` components, their squared distance is at least
`n * sum((mean - mean')**2 + (std - std')**2)` (Hwang et al., "A Fast Nearest Neighbor
Search Algorithm by Nonlinear Embedding", 2012), and shorter segments give a tighter bound. Since
`2 * q.x = |q|**2 + |x|**2 - distance**2`, a lower bound on the distance gives an upper bound on the score.
A pair is scored exactly only if every upper bound, from coarse to fine, is at least the query's k-th score.

Candidates are clustered into cells by those statistics. Each query first searches one block of its own
cell to get an initial k-th score. It is then shuffled only to the cells whose upper bound meets that threshold.
"""

from collections.abc import Iterator
from copy import copy
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cvelake.functions.sql import literals
from cvelake.llm.corpus import materialize, materialize_with_cleanup
from cvelake.llm.vector_cells import (
    SEGMENT_LENGTHS,
    TOLERANCE,
    Cells,
    as_matrix,
    statistics,
)
from cvelake.operators.sizing import shuffle_partitions

# Approximate number of vector components per block of queries or candidates.
BLOCK_COMPONENTS = 1 << 20

_QUERIES_PER_STEP = 128
_CANDIDATES_PER_STEP = 1024
_COMPONENTS_PER_PRODUCT = 1 << 16
# While more than this fraction of a batch's pairs is unpruned, a dense matrix product is cheaper than gathering them.
_DENSITY_THRESHOLD = 1 / 32
_MAX_SCORE = 2.0**63 * (1 - TOLERANCE)
_MAX_EXACT_FLOAT = 2.0**52
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each `embedding` with `floor(scale * x)`, returning `vec_id` and the integer `vector`.

    A row is dropped if its id or embedding is null, or if any component is null, not finite or
    outside the 64-bit integer range after scaling.
    """
    is_valid = f"forall(embedding, x -> coalesce(abs({scale} * double(x)) < {2.0**63!r}D, false))"
    return embeddings.filter(f"vec_id IS NOT NULL AND {is_valid}").selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` candidates, or all if there are fewer.

    Both inputs have the schema returned by `quantize`. A query never matches its own id, ties are
    broken by the smaller id, and shorter vectors are zero-padded. Duplicate candidates get
    consecutive ranks, and queries with the same id share one ranking.

    Each cell's candidates and queries are hash-partitioned into blocks of bounded size, regardless of skew.
    If a score doesn't fit in 64 bits, the job fails with an OverflowError rather than ranking incorrectly.
    """
    stat_exprs = ("count(*) AS rows", "nvl(max(size(vector)), 0) AS width")
    query_stats = queries.selectExpr(*stat_exprs).first()
    candidate_stats = candidates.selectExpr(*stat_exprs).first()
    width = max(query_stats.width, candidate_stats.width, 1)
    if not query_stats.rows or not candidate_stats.rows:
        return _top_k_hits(queries.sparkSession.createDataFrame([], _HITS_SCHEMA), k)
    rows_per_block = max(block_components // width, 1)
    # Use several cells even for a small candidate set, so that all tasks have work.
    n_cells = max(
        ceil(candidate_stats.rows / rows_per_block),
        min(isqrt(candidate_stats.rows // k), shuffle_partitions(candidates)),
    )
    cells = Cells.fit(candidates, width, n_cells)

    def run_search() -> DataFrame:
        candidates_df = materialize(cells.place(candidates))
        queries_df = materialize(cells.place(queries).drop("point"))
        candidate_side = _Side(
            candidates_df.selectExpr("vec_id", "vector", "cell"), rows_per_block
        )
        query_side = _Side(
            queries_df.withColumn("needed", F.lit(-np.inf)), rows_per_block
        )
        kth_hits = _top_k_hits(
            _meet(query_side, candidate_side.first_blocks(), width, k), k
        ).filter(F.col("rank") == k)
        with_min_scores = queries_df.join(
            kth_hits.selectExpr("query_id AS vec_id", "double(score) AS needed"),
            "vec_id",
            "left",
        )
        probe_cells = cells.within_reach(candidates_df, "vector", "needed")
        routed = materialize(
            with_min_scores.fillna(-np.inf, "needed").withColumn("cell", probe_cells)
        )
        return _top_k_hits(
            _meet(
                _Side(routed.withColumn("cell", F.explode("cell")), rows_per_block),
                candidate_side,
                width,
                k,
            ),
            k,
        )

    return materialize_with_cleanup(queries.sparkSession, run_search)


class _Side:
    """One side (queries or candidates) of the block join.

    Each row is hashed to a `block` within its `cell`, and `blocks` maps each cell to its block count.
    """

    def __init__(self, rows: DataFrame, rows_per_block: int):
        self.blocks = {
            cell: ceil(size / rows_per_block)
            for cell, size in rows.groupBy("cell").count().collect()
        }
        self.rows = rows.withColumn(
            "block", F.expr(f"int(pmod(xxhash64(vec_id), {self._blocks_of_cell}))")
        )

    def first_blocks(self) -> "_Side":
        subset = copy(self)
        subset.rows, subset.blocks = self.rows.filter("block = 0"), dict.fromkeys(
            self.blocks, 1
        )
        return subset

    def facing(self, other: "_Side", block_col: str, other_block_col: str) -> DataFrame:
        """Replicate each row once for every block that `other` has in the same cell."""
        replicate_expr = f"posexplode(array_repeat(0, {other._blocks_of_cell})) AS ({other_block_col}, unused)"
        passthrough_cols = [
            f"{name} AS {name}" for name in self.rows.columns if name != "block"
        ]
        return self.rows.selectExpr(
            *passthrough_cols, f"block AS {block_col}", replicate_expr
        ).drop("unused")

    @property
    def _blocks_of_cell(self) -> str:
        return f"nvl(get(array({literals(self.blocks.get(cell, 0) for cell in range(max(self.blocks) + 1))}), cell), 0)"


def _meet(queries: _Side, candidates: _Side, width: int, k: int) -> DataFrame:
    """Cogroup the query and candidate blocks of each cell, and return each query's top `k` hits per candidate block."""

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_blocks(
            _VectorBlock(query_rows, width), _VectorBlock(candidate_rows, width), k
        )

    group_keys = "cell", "query_block", "candidate_block"
    sides = queries.facing(candidates, *group_keys[1:]), candidates.facing(
        queries, *group_keys[:0:-1]
    )
    left, right = (
        side.repartition(shuffle_partitions(side), *group_keys).groupBy(*group_keys)
        for side in sides
    )
    return left.cogroup(right).applyInArrow(search, _HITS_SCHEMA)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _VectorBlock:
    """A matrix of vectors sorted by id, with their norms, statistics per segment length and minimum scores (`needed`)."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = as_matrix(rows["vector"].combine_chunks(), width)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.statistics = [
            statistics(self.vectors, segment_length)
            for segment_length in SEGMENT_LENGTHS
        ]
        self.needed = (
            rows["needed"].to_numpy()
            if "needed" in rows.column_names
            else np.full(len(rows), -np.inf)
        )


def _search_blocks(queries: _VectorBlock, candidates: _VectorBlock, k: int) -> pa.Table:
    starts = range(0, len(queries.ids), _QUERIES_PER_STEP)
    batches = (
        np.arange(start, min(start + _QUERIES_PER_STEP, len(queries.ids)))
        for start in starts
    )
    query_idx, candidate_idx, scores = np.hstack(
        [
            np.empty((3, 0), np.int64),
            *(_scan(queries, b, candidates, k) for b in batches),
        ]
    )
    return pa.table(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": candidates.ids[candidate_idx],
            "score": scores,
        }
    )


def _scan(
    queries: _VectorBlock, asking: np.ndarray, candidates: _VectorBlock, k: int
) -> np.ndarray:
    """Return the top `k` hits for the query indices `asking`, as three rows: query index, candidate index and score."""
    hits = np.empty((3, 0), np.int64)
    min_scores = queries.needed.copy()
    for candidate_idx in _iter_growing_batches(len(candidates.ids), k):
        pairs = _prune_candidates(
            queries, asking, candidates, candidate_idx, min_scores
        )
        scores = _exact_scores(queries, candidates, *pairs)
        hits = np.hstack(
            [hits, np.vstack([*pairs, scores])[:, scores >= min_scores[pairs[0]]]]
        )
        hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
        min_scores[hits[0, ranks == k - 1]] = hits[2, ranks == k - 1]
        hits = hits[:, ranks < k]
    return hits


def _iter_growing_batches(rows: int, k: int) -> Iterator[np.ndarray]:
    """Yield batches of row indices, starting small so that a k-th score is available early for pruning."""
    start = 0
    while start < rows:
        end = min(start + min(max(2 * start, 4 * k), _CANDIDATES_PER_STEP), rows)
        yield np.arange(start, end)
        start = end


def _prune_candidates(
    queries: _VectorBlock,
    asking: np.ndarray,
    candidates: _VectorBlock,
    offered: np.ndarray,
    min_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of query indices (`asking`) and candidate indices (`offered`) that no upper bound rules out.

    Once the remaining pairs are sparse, finer levels are evaluated on those pairs only.
    """
    thresholds = (
        min_scores - TOLERANCE * queries.lengths * candidates.lengths[offered].max()
    )
    pair_mask = queries.ids[asking, None] != candidates.ids[offered]
    levels = zip(queries.statistics, candidates.statistics)
    for query_stats, candidate_stats in levels:
        pair_mask &= (
            query_stats[asking] @ candidate_stats[offered].T >= thresholds[asking, None]
        )
        if np.count_nonzero(pair_mask) <= _DENSITY_THRESHOLD * pair_mask.size:
            break
    rows, columns = np.divmod(np.flatnonzero(pair_mask), len(offered))
    asking, offered = asking[rows], offered[columns]
    for query_stats, candidate_stats in levels:
        keep_mask = (
            np.einsum("ij,ij->i", query_stats[asking], candidate_stats[offered])
            >= thresholds[asking]
        )
        asking = asking[keep_mask]
        offered = offered[keep_mask]
    return asking, offered


def _exact_scores(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    asking: np.ndarray,
    offered: np.ndarray,
) -> np.ndarray:
    """Compute the exact score of each pair of query index (`asking`) and candidate index (`offered`).

    Floating-point arithmetic is exact as long as no partial sum can exceed the 53-bit significand.
    """
    if len(asking):
        rows, columns = (
            slice(indices.min(), indices.max() + 1) for indices in (asking, offered)
        )
        left = queries.vectors[rows]
        right = candidates.vectors[columns]
        norm_bound = queries.lengths[rows].max() * candidates.lengths[columns].max()
        if (
            len(asking) > _DENSITY_THRESHOLD * len(left) * len(right)
            and norm_bound < _MAX_EXACT_FLOAT
        ):
            products = left.astype(float) @ right.astype(float).T
            return products[asking - rows.start, offered - columns.start].astype(
                np.int64
            )
    may_overflow = queries.lengths[asking] * candidates.lengths[offered] >= _MAX_SCORE
    for query, candidate in zip(asking[may_overflow], offered[may_overflow]):
        if (
            abs(
                queries.vectors[query].astype(object)
                @ candidates.vectors[candidate].astype(object)
            )
            >= 1 << 63
        ):
            raise OverflowError(
                f"the score of {queries.ids[query]} and {candidates.ids[candidate]} exceeds 64 bits"
            )
    scores = np.empty(len(asking), np.int64)
    batch_size = max(_COMPONENTS_PER_PRODUCT // queries.vectors.shape[1], 1)
    for start in range(0, len(asking), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i",
            queries.vectors[asking[batch]],
            candidates.vectors[offered[batch]],
        )
    return scores
