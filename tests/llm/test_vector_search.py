from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from cvelake.llm import queries, vector_search
from cvelake.llm.vector_search import quantize, top_inner_products
from tests.llm.corpora import to_multiset, with_clashing_columns


def search_with_duckdb(embeddings_df):
    sql = files("cvelake.llm").joinpath("sql/nearest_embeddings.sql").read_text()
    return (
        duckdb.connect()
        .register("embeddings", embeddings_df.toArrow())
        .sql(sql)
        .fetchall()
    )


def create_embeddings_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    )


def search(embeddings_df, **options):
    vectors_df = quantize(embeddings_df)
    return top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 5, **options
    ).collect()


def test_nearest_embeddings_matches_duckdb_on_snapshot(spark, small_snapshot):
    expected = search_with_duckdb(
        queries.read_table(spark, small_snapshot, "embeddings")
    )
    assert to_multiset(
        queries.nearest_embeddings(spark, small_snapshot).collect()
    ) == to_multiset(expected)


def test_ties_and_edge_case_vectors_match_duckdb_across_blocks(spark):
    coarse_vectors = (np.random.default_rng(1).integers(-2, 3, (400, 6)) / 4).tolist()
    rows = [
        (5 * n, coarse_vectors[0] if n % 3 == 0 else vector)
        for n, vector in enumerate(coarse_vectors)
    ]
    rows += [
        (-50, None),
        (-100, [1.0, None]),
        (1, [float("nan")] * 6),
        (2, [float("inf")] * 6),
        (None, [9.0] * 6),
    ]
    rows += [
        (-150, []),
        (-200, [0.0] * 6),
        (-250, [-0.001] * 40),
        (3, [4e5, -3e5]),
        (3, [4e5, -3e5]),
    ]
    embeddings_df = create_embeddings_df(spark, rows)
    assert to_multiset(search(embeddings_df, block_components=40 * 25)) == to_multiset(
        search_with_duckdb(embeddings_df)
    )


def test_search_prunes_most_cells_and_matches_brute_force_on_clustered_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    pair_counts = []
    original_meet = vector_search._meet
    centroids = np.repeat(rng.integers(-99, 99, (20, 8)), 8, axis=1)
    vectors = centroids[rng.integers(20, size=4000)] + rng.integers(-9, 9, (4000, 64))
    ids = np.arange(4000)
    ids[1] = 0

    def counting_meet(query_side, candidate_side, *args):
        cell_sizes = [
            dict(side.rows.groupBy("cell").count().collect())
            for side in (query_side, candidate_side)
        ]
        pair_counts.append(
            sum(
                size * cell_sizes[1].get(cell, 0)
                for cell, size in cell_sizes[0].items()
            )
        )
        return original_meet(query_side, candidate_side, *args)

    monkeypatch.setattr(vector_search, "_meet", counting_meet)
    actual = search(
        create_embeddings_df(spark, zip(ids.tolist(), (vectors / 256).tolist())),
        block_components=64 * 100,
    )
    expected = []
    for query_id in range(0, 4000, 50):
        scores = vectors[ids == query_id] @ vectors[ids != query_id].T
        top_k = sorted(
            zip(-scores.ravel(), np.tile(ids[ids != query_id], len(scores)))
        )[:5]
        expected += [
            (query_id, rank, neighbor_id, -negated_score)
            for rank, (negated_score, neighbor_id) in enumerate(top_k, 1)
        ]
    assert to_multiset(actual) == to_multiset(expected)
    assert sum(pair_counts) < 0.2 * 81 * 4000


def test_fewer_than_k_candidates(spark):
    assert search(create_embeddings_df(spark, [(0, [1.0]), (1, [-1.0])])) == [
        (0, 1, 1, -65536)
    ]
    assert search(create_embeddings_df(spark, [])) == []


def test_scores_are_exact_within_int64_and_raise_on_overflow(spark):
    assert search(
        create_embeddings_df(spark, [(0, [2.0**40, 1.0]), (1, [64.0, 1 / 256])])
    ) == [(0, 1, 1, 2**62 + 256)]
    with pytest.raises(PythonException, match="OverflowError"):
        search(create_embeddings_df(spark, [(0, [1e9]), (1, [1e9])]))


def test_bounds_prune_most_exact_score_computations(monkeypatch):
    rng = np.random.default_rng(2)
    scored_counts = []
    original_exact_scores = vector_search._exact_scores
    vectors = np.repeat(rng.integers(-99, 99, (3000, 8)), 8, axis=1) + rng.integers(
        -9, 9, (3000, 64)
    )
    block = vector_search._VectorBlock(
        pa.table({"vec_id": np.arange(3000), "vector": list(vectors)}), 64
    )
    monkeypatch.setattr(
        vector_search,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[2]))
        or original_exact_scores(*args),
    )
    vector_search._scan(block, np.arange(50), block, 5)
    assert sum(scored_counts) < 0.05 * 50 * 3000
