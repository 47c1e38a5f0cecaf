import random

import numpy as np
import pyarrow as pa
import pytest

from cvelake.llm import jaccard_join as jaccard
from cvelake.llm import queries
from cvelake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from cvelake.llm.lsh_forest import DIGIT_BYTES, LshForest
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    read_snapshot_rows,
)


def brute_force_jaccard_join(rows):
    """Yield the expected `(doc_id, class_id, n_links, copy_of)` rows by comparing all document pairs."""
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    neighbors = {
        left_id: [
            right_id
            for right_id, right in shingle_sets.items()
            if right_id != left_id and 5 * len(left & right) >= 4 * len(left | right)
        ]
        for left_id, left in shingle_sets.items()
        if left
    }
    for doc_id, text in rows:
        visited, frontier = set(), {doc_id}
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in neighbors.get(node, [])
            } - visited
        copy_of = (
            min(other_id for other_id, other_text in rows if other_text == text)
            if doc_id in neighbors
            else doc_id
        )
        yield doc_id, min(visited), len(neighbors.get(doc_id, [])), copy_of


def apply_random_edits(text, num_edits, rng):
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(cell_texts=7, cell_shingles=900)],
)
def test_links_and_clusters_match_brute_force_within_and_across_cells(
    spark, similarity
):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [
        apply_random_edits(generate_text(1, 200), rng.randint(0, 5), rng)
        for _ in range(70)
    ]
    texts += [" ".join(vocabulary[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        generate_text(2, 60) + " " + generate_text(10 + n, rng.randint(1, 25))
        for n in range(40)
    ]
    texts += [
        generate_text(3, 44) + "".join(f" {n}.{slot}" for slot in range(n % 9))
        for n in range(27)
    ] * 2
    texts += [
        generate_text(4, 44) + "".join(f" {n}.{slot}" for slot in range(7))
        for n in range(30, 33)
    ]
    texts += [generate_text(100 + n, 50) for n in range(30)] + [
        "one two",
        "one  two\n",
        "one",
        "",
        "",
        None,
        " ",
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert to_multiset(
        jaccard_join(documents(spark, rows), similarity).collect()
    ) == to_multiset(brute_force_jaccard_join(rows))


def test_templated_documents_are_linked_without_pairwise_comparison(spark, monkeypatch):
    original_verify = jaccard._verify_tile
    monkeypatch.setattr(
        jaccard,
        "_verify_tile",
        lambda tile, config: original_verify(tile, config) if len(tile) == 1 else 0,
    )
    templated_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        f"concat('{generate_text(1, 60)} ', id, ' {generate_text(2, 60)}') AS text",
    )
    assert jaccard_join(templated_df).select(
        "class_id", "n_links"
    ).distinct().collect() == [(0, 2999)]


def test_pairs_with_shared_header_are_verified_once(spark, monkeypatch):
    rng = random.Random(5)
    verified_count = spark.sparkContext.accumulator(0)
    original_verify = jaccard._verify_tile
    monkeypatch.setattr(
        jaccard,
        "_verify_tile",
        lambda tile, *args: verified_count.add(len(tile))
        or original_verify(tile, *args),
    )
    bodies = [generate_text(1000 + pair_id, 45) for pair_id in range(1500)]
    rows = [
        (
            doc_id,
            f"{generate_text(1, 100)} {apply_random_edits(bodies[doc_id // 2], doc_id % 2, rng)}",
        )
        for doc_id in range(3000)
    ]
    actual = jaccard_join(documents(spark, rows)).collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, doc_id - doc_id % 2, 1, doc_id) for doc_id in range(3000)
    )
    assert verified_count.value < 1.5 * len(rows)


def test_null_ids_have_no_cluster_and_duplicate_rows_are_linked(spark):
    result_df = jaccard_join(
        documents(spark, [*EDGE_CASE_ROWS, (None, generate_text(2, 90))])
    ).filter("doc_id IS NULL OR n_links > 0")
    assert to_multiset(result_df.collect()) == to_multiset(
        [(None, None, 0, None), (50, 50, 1, 50)] * 2
    )


def test_snapshot_clusters_match_brute_force(spark, small_snapshot):
    expected = brute_force_jaccard_join(
        read_snapshot_rows(small_snapshot, "documents", "doc_id", "text")
    )
    assert to_multiset(
        queries.near_duplicate_clusters(spark, small_snapshot).collect()
    ) == to_multiset(expected)


def test_drop_near_duplicates_preserves_edge_case_rows_and_extra_columns(spark):
    duplicates = [
        (70, generate_text(1, 9000) + " more"),
        (71, generate_text(2, 90)),
        (72, generate_text(4, 80)),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*EDGE_CASE_ROWS, *duplicates])
    )
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        (*row, *CLASHING_COLUMNS) for row in set(EDGE_CASE_ROWS)
    )


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_truncated_signatures_match_prefix_of_full_signatures():
    forest = LshForest()
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    full, truncated = (
        forest.sign(texts, 5, digits)[0].reshape(len(texts), forest.trees, -1)
        for digits in (None, 3)
    )
    assert np.array_equal(truncated, full[:, :, : 3 * DIGIT_BYTES])


def test_shorter_prefixes_increase_recall_as_predicted():
    forest, num_pairs = LshForest(trees=4), 1500
    texts = [
        " ".join(f"{pair_id}.{pos}" for pos in range(shift, 49 + shift))
        for shift in (0, 5)
        for pair_id in range(num_pairs)
    ]
    signatures, _ = forest.sign(pa.array(texts), 5)
    left_indices = np.arange(num_pairs)
    pair_mask = np.eye(num_pairs, dtype=bool)
    for digits in (8, 5, 2):
        observed_recall = (
            forest.matching_pairs(
                signatures, left_indices, num_pairs + left_indices, pair_mask, digits
            ).sum()
            / num_pairs
        )
        assert observed_recall == pytest.approx(forest.recall(0.8, digits), abs=0.04)
    assert forest.shortest_prefix(0.8, 0.9) == 3
    with pytest.raises(ValueError, match="can't reach"):
        forest.shortest_prefix(0.8, 0.99999)
