import hashlib
import random
import re
from collections import Counter
from itertools import accumulate, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cvelake.llm import queries
from cvelake.llm.suffix_arrays import longest_previous_factors, suffix_arrays_by_column
from cvelake.llm.suffix_dedup import drop_repeats, find_repeats
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_snapshot_rows,
)


def brute_force_suffix_dedup(rows, length, keep_first):
    """Yield `(doc_id, n_bytes, spans, kept_bytes)` per document by counting every `length`-byte window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in sorted(rows)]
    counts = Counter(
        text[pos : pos + length]
        for _, text in texts
        for pos in range(len(text) - length + 1)
    )
    seen = set()
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if counts[window := text[pos : pos + length]] > 1:
                if window in seen or not keep_first:
                    removal_mask[pos : pos + length] = b"\1" * length
                seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], kept_bytes


def generate_overlapping_texts(length):
    """Generate rows whose texts share substrings of about `length` bytes, with one passage common to a third of them."""
    rng = random.Random(length)
    source = generate_text(0, length)

    def random_substring():
        start = rng.randrange(len(source))
        return source[start : start + length + rng.randint(-length // 8, 3)]

    texts = [
        random_substring() + generate_text(n, rng.randint(0, 30)) + random_substring()
        for n in range(60)
    ]
    texts += [
        generate_text(100 + n, length // 5)
        + " "
        + generate_text(7, length // 4)
        + " "
        + generate_text(200 + n, 20)
        for n in range(40)
    ]
    texts += [
        texts[3],
        texts[3],
        "ab" * length,
        "z" * (length + 1),
        "y" * length,
        "",
        None,
        "é" * 40_000,
    ]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts))


@given(st.text("ab", min_size=1, max_size=60))
def test_longest_previous_factors(text):
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    lcp = [
        0,
        *(
            len(commonprefix([text[a:], text[b:]]))
            for a, b in zip(suffix_array, suffix_array[1:])
        ),
    ]
    lengths, sources = longest_previous_factors(np.array(suffix_array), np.array(lcp))
    for pos, length, source in zip(suffix_array, lengths, sources):
        assert length == max(
            (
                len(commonprefix([text[pos:], text[prev_pos:]]))
                for prev_pos in range(pos)
            ),
            default=0,
        )
        assert (
            not length
            or suffix_array[source] < pos
            and text.startswith(text[pos : pos + length], suffix_array[source])
        )


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 200]), min_size=6, max_size=6),
        min_size=1,
        max_size=20,
    )
)
def test_induced_suffix_arrays(rows):
    for column, suffix_array, lcp in suffix_arrays_by_column(
        np.array(rows, np.uint8), 4
    ):
        suffixes = [rows[row][column:] for row in suffix_array]
        assert suffixes == sorted(row[column:] for row in rows)
        assert lcp.tolist() == [
            0,
            *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
        ]


@pytest.mark.parametrize(
    "length, keep_first, contexts_per_bucket",
    [(400, True, 2048), (400, False, 3), (50, True, 1), (7, False, 2048)],
)
def test_find_repeats_matches_brute_force_including_split_buckets(
    spark, length, keep_first, contexts_per_bucket
):
    rows = generate_overlapping_texts(length)
    repeats_df = find_repeats(
        documents(spark, rows), length, keep_first, contexts_per_bucket
    )
    assert to_multiset(repeats_df.collect()) == to_multiset(
        brute_force_suffix_dedup(rows, length, keep_first)
    )


def assert_both_views_equal_brute_force(actual_df, rows):
    """Check the audit columns and the deduplicated text against the brute-force reference.

    Null IDs sort first and identical rows count as one document, so the distinct rows are
    renumbered before being passed to `brute_force_suffix_dedup`.
    """
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is not None, row[0]))
    indexed_rows = [(index, text) for index, (_, text) in enumerate(distinct_rows)]
    results_by_row = dict(
        zip(
            distinct_rows,
            zip(
                brute_force_suffix_dedup(indexed_rows, 400, False),
                brute_force_suffix_dedup(indexed_rows, 200, True),
            ),
        )
    )
    expected = []
    for doc_id, text in rows:
        (_, n_bytes, spans, kept_bytes), (_, _, duplicate_spans, _) = results_by_row[
            doc_id, text
        ]
        removed_offsets, char_ends = {
            pos for span in duplicate_spans for pos in range(*span)
        }, accumulate(map(len, map(str.encode, text or "")))
        byte_ranges = (range(*span) for span in pairwise([0, *char_ends]))
        deduped_text = "".join(
            char
            for char, byte_range in zip(text or "", byte_ranges)
            if removed_offsets.isdisjoint(byte_range)
        )
        audit_values = (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        expected.append(
            (doc_id, *audit_values, n_bytes - len(deduped_text.encode()), deduped_text)
        )
    assert to_multiset(actual_df.collect()) == to_multiset(expected)


def test_repeated_passages_matches_brute_force_on_snapshot(spark, small_snapshot):
    rows = read_snapshot_rows(small_snapshot, "documents", "doc_id", "text")
    assert_both_views_equal_brute_force(
        queries.repeated_passages(spark, small_snapshot), rows
    )


def test_repeated_passages_matches_brute_force_on_edge_cases(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (70, f"é{generate_text(5, 70)}é"),
        (71, generate_text(2, 90)),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_both_views_equal_brute_force(
        queries.repeated_passages(spark, str(tmp_path)), rows
    )


def test_drop_repeats_preserves_first_occurrences_character_boundaries_and_columns(
    spark,
):
    passage = generate_text(9, 100)
    # The two-byte characters next to the passage differ between documents but share one UTF-8 byte.
    original = (60, f"1©{passage}é1")
    near_duplicate = (61, f"2é{passage}è2")
    exact_duplicate = (62, f"1©{passage}é1")
    deduped_df = drop_repeats(
        documents(spark, [*EDGE_CASE_ROWS, original, near_duplicate, exact_duplicate])
    )
    shortened_texts = {10: "a", 11: "ha " + EDGE_CASE_ROWS[11][1][2700:]}
    expected = [
        *(
            (doc_id, shortened_texts.get(doc_id, text))
            for doc_id, text in EDGE_CASE_ROWS
        ),
        original,
        (61, "22"),
    ]
    assert to_multiset(deduped_df.collect()) == to_multiset(
        (*row, *CLASHING_COLUMNS) for row in expected
    )


def test_drop_repeats_evaluates_udf_once_to_use_one_python_worker_per_task(
    spark, capsys
):
    passage = generate_text(9, 100)
    deduped_df = drop_repeats(
        documents(
            spark, [(1, passage), (2, passage), (3, f"#{passage}#"), (4, ""), (5, None)]
        )
    )
    deduped_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert to_multiset(deduped_df.select("doc_id", "text").collect()) == to_multiset(
        [(1, passage), (3, "##"), (4, ""), (5, None)]
    )


def test_empty_table(spark):
    assert find_repeats(documents(spark, [])).collect() == []
