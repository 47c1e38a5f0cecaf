import random
from collections import Counter, defaultdict
from itertools import permutations
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cvelake.llm import packing, queries
from cvelake.llm.encoding import get_tokenizer_path
from cvelake.llm.packing_plan import (
    best_fit_decreasing,
    plan_sequences,
    group_by_length,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    crc32,
    documents,
    read_snapshot_rows,
)


def count_sequences(plan):
    return sum(pattern.sequences for pattern in plan)


def assert_valid_placement(rows, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        ends = [offset + length for offset, length in sorted(chunks)]
        assert [offset for offset, _ in sorted(chunks)] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 9) | st.integers(1, 10**10)),
    st.integers(1, 20),
)
def test_plan_assigns_every_chunk_exactly_once(length_counts, num_groups):
    assigned_counts = Counter()
    for pattern in plan_sequences(length_counts, 64, [(1 / 8, num_groups)]):
        assert pattern.sequences > 0
        assert (
            0
            <= pattern.free
            == 64 - sum(length * count for length, count in pattern.pieces.items())
            < 64
        )
        assigned_counts.update(
            {
                length: count * pattern.sequences
                for length, count in pattern.pieces.items()
            }
        )
    assert assigned_counts == length_counts


def test_groups_have_equal_size_and_round_lengths_up():
    assert group_by_length({9: 1, 8: 3, 5: 2}, 3) == {
        9: {9: 1, 8: 1},
        8: {8: 2},
        5: {5: 2},
    }


def test_plan_is_optimal_where_best_fit_decreasing_is_suboptimal():
    length_counts = {1032: 600, 528: 600, 520: 600, 496: 1200}
    assert count_sequences(best_fit_decreasing([], length_counts, 2048)) == 1100
    assert count_sequences(plan_sequences(length_counts, 2048, [(1 / 16, 5)])) == 900


def test_plan_is_near_lower_bound_for_typical_lengths():
    rng = random.Random(1)
    length_counts = Counter(
        int(rng.lognormvariate(6.4, 1)) % 2048 + 1 for _ in range(50_000)
    )
    lower_bound = sum(length * count for length, count in length_counts.items()) / 2048
    assert count_sequences(plan_sequences(length_counts, 2048)) <= 1.001 * lower_bound


def test_snapshot_documents_are_chunked_and_packed_tightly(
    spark, small_snapshot, word_ids
):
    expected = []
    for doc_id, text in read_snapshot_rows(
        small_snapshot, "documents", "doc_id", "text"
    ):
        token_ids = [*word_ids(text), 0]
        chunks = [
            (start, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        ]
        expected += [
            (doc_id, start // 2048, start, len(chunk), crc32(chunk))
            for start, chunk in chunks
        ]
    rows = queries.packed_chunks(spark, small_snapshot).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert (
        assert_valid_placement(rows, 2048)
        <= ceil(sum(row.length for row in rows) / 2048) + 1
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, word_ids):
    chunks_df = packing.split_into_chunks(
        documents(spark, EDGE_CASE_ROWS),
        get_tokenizer_path(queries.WORD_TOKENIZER),
        capacity=100,
    )
    packed_df = packing.pack_chunks(
        chunks_df.selectExpr("*", "'mine' AS rank", "'mine' AS row", "-1 AS offset"),
        capacity=100,
    )
    rows = packed_df.collect()
    assert_valid_placement(rows, 100)
    assert {(row.rank, row.row) for row in rows} == {("mine", "mine")}

    sequences = {
        row.sequence_id: row.token_ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = [
        (row.doc_id, row.start, sequences[row.sequence_id][row.offset :][: row.length])
        for row in rows
    ]
    tokenized_docs = [(doc_id, [*word_ids(text), 0]) for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(actual) == to_multiset(
        (doc_id, start, ids[start : start + 100])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 100)
    )


def test_empty_input_and_oversized_chunks(spark):
    chunks_df = spark.range(3).selectExpr(
        "id AS doc_id", "0 AS piece", "id + 9 AS length"
    )
    assert packing.pack_chunks(chunks_df.filter("false")).collect() == []
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_chunks(chunks_df, capacity=10)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=7))
def test_small_plans_are_within_one_sequence_of_brute_force_optimum(lengths):
    def count_next_fit_sequences(ordered_lengths):
        num_sequences, remaining = 0, 0
        for length in ordered_lengths:
            num_sequences, remaining = (
                (num_sequences, remaining - length)
                if length <= remaining
                else (num_sequences + 1, 60 - length)
            )
        return num_sequences

    optimum = min(map(count_next_fit_sequences, permutations(lengths)))
    assert (
        optimum <= count_sequences(plan_sequences(Counter(lengths), 60)) <= optimum + 1
    )
