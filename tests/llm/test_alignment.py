import hashlib
import json
import re
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cvelake.llm import alignment, queries
from cvelake.llm.alignment import TokenAligner
from cvelake.llm.encoding import get_tokenizer_path
from cvelake.llm.token_links import TokenizerPair
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_text,
    read_snapshot_rows,
)

FRAGMENTS = [
    *" \n\r\t!a.,' ▁　1é漢",
    "  ",
    "'s",
    "aaaa",
    "the",
    "! ",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "🙂",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
        "".join
    ),
    max_size=5,
)


class BruteForceAligner:
    """Reference aligner that encodes full texts with both tokenizers and compares token byte spans within each group."""

    def __init__(self, a_path, b_path):
        self.a = Tokenizer.from_file(a_path)
        self.b = SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        alphabet = sorted(ByteLevel.alphabet())
        remapped_bytes = iter(byte for byte in range(256) if chr(byte) not in alphabet)
        self.byte_of = {
            char: ord(char) if ord(char) < 256 else next(remapped_bytes)
            for char in alphabet
        }

    def piece_bytes(self, piece):
        is_byte = re.fullmatch("<0x..>", piece)
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def groups(self, text):
        """Return the A and B tokens of each alignment group as `(id, start, end)` tuples."""
        a_ids = self.a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = self.b.encode(text or "")
        a_bytes = [
            bytes(map(self.byte_of.get, self.a.id_to_token(token_id)))
            for token_id in a_ids
        ]
        b_bytes = [self.piece_bytes(self.b.id_to_piece(token_id)) for token_id in b_ids]
        if (
            not text
            or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode()
        ):
            return []
        offsets = [
            list(accumulate(map(len, token_bytes), initial=0))
            for token_bytes in (a_bytes, b_bytes)
        ]
        shared_offsets = set(offsets[0]) & set(offsets[1])
        groups = [([], []) for _ in range(len(shared_offsets) - 1)]
        for side, token_ids in enumerate((a_ids, b_ids)):
            group_index = 0
            for token_id, (start, end) in zip(token_ids, pairwise(offsets[side])):
                groups[group_index][side].append((token_id, start, end))
                group_index += end in shared_offsets
        return groups

    def rows(self, docs):
        doc_groups = [(doc_id, self.groups(text)) for doc_id, text in docs]
        pair_counts = Counter(
            pair for _, groups in doc_groups for pair in get_overlapping_pairs(groups)
        )
        max_counts = Counter()
        for (_, b_id), count in pair_counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        for doc_id, groups in doc_groups:
            links, token_counts = get_overlapping_pairs(groups), [
                sum(len(group[side]) for group in groups) for side in (0, 1)
            ]
            n_best = sum(pair_counts[pair] == max_counts[pair[1]] for pair in links)
            yield doc_id, *token_counts, len(groups), len(links), n_best, sum(
                map(pair_counts.get, links)
            ), format_groups(groups)


def get_overlapping_pairs(groups):
    return [
        (a[0], b[0])
        for left, right in groups
        for a in left
        for b in right
        if a[1] < b[2] and b[1] < a[2]
    ]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(str(token[0]) for token in side) for side in group)
        for group in groups
    )


@pytest.fixture(scope="module")
def paths():
    return get_tokenizer_path(queries.BYTE_TOKENIZER), get_tokenizer_path(
        queries.PIECE_TOKENIZER
    )


@pytest.fixture(scope="module")
def brute_force(paths):
    return BruteForceAligner(*paths)


@pytest.fixture(scope="module")
def pair(paths):
    return TokenizerPair(*(Path(path).read_bytes() for path in paths))


@settings(max_examples=200, deadline=None)
@given(TEXTS)
@example(["a! ", " ", "a   b", "fine a▁ b", "fine", ""])
def test_per_word_alignment_matches_full_text_alignment(pair, brute_force, texts):
    links = pair.link(pa.array(texts, pa.string()))
    expected = [brute_force.groups(text) for text in texts]
    assert pair.groups(links).to_pylist() == [
        format_groups(groups) for groups in expected
    ]
    actual = links.pairs_per_text(links.a >= 0).to_pylist()
    assert [[divmod(key, 1 << 32) for key in keys] for keys in actual] == [
        get_overlapping_pairs(groups) for groups in expected
    ]


@pytest.mark.parametrize("held_pairs", [alignment.MAX_IN_MEMORY_PAIRS, 100, 0])
def test_edge_cases_match_brute_force_for_any_in_memory_pair_limit(
    spark, paths, brute_force, held_pairs
):
    rows = [*EDGE_CASE_ROWS, (60, "the mark ▁ of a space")]
    docs_df = documents(spark, rows)
    aligner = TokenAligner(spark, *paths)
    aligned = aligner.align(
        docs_df, aligner.count_links(docs_df), held_pairs=held_pairs
    ).collect()
    assert to_multiset(aligned) == to_multiset(brute_force.rows(rows))
    assert {row.doc_id for row in aligned if row[1:] == (0, 0, 0, 0, 0, 0, "")} == {
        0,
        1,
        60,
    }


def test_snapshot_digests_match_brute_force(spark, small_snapshot, brute_force):
    expected = brute_force.rows(
        read_snapshot_rows(small_snapshot, "documents", "doc_id", "text")
    )
    hashed_rows = (
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in expected
    )
    assert to_multiset(
        queries.aligned_tokens(spark, small_snapshot).collect()
    ) == to_multiset(hashed_rows)


def test_tasks_emit_pairs_only_for_groups_that_are_not_one_to_one(
    pair, brute_force, monkeypatch
):
    monkeypatch.setattr(alignment, "_PAIRS_PER_TALLY", 10)
    texts = ["the cat and the dog", generate_text(1, 200), generate_text(2, 200)]
    batches = (pa.record_batch({"text": [text]}) for text in texts)
    *partial_rows, final_row = pa.Table.from_batches(
        alignment._tally(lambda: pair, batches)
    ).to_pylist()
    groups = [group for text in texts for group in brute_force.groups(text)]
    multi_token_groups = [
        (left, right) for left, right in groups if len(left) + len(right) > 2
    ]
    assert len(final_row["by_a_id"]) == len(pair.twins) and sum(
        final_row["by_a_id"]
    ) == len(groups) - len(multi_token_groups)
    assert len(partial_rows) == 2 and sum(
        sum(row["links"]) for row in partial_rows
    ) == len(get_overlapping_pairs(multi_token_groups))


def test_texts_are_not_split_when_tokenizer_can_merge_across_spaces(paths, tmp_path):
    tokenizer_config = json.loads(Path(paths[0]).read_text())
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    (unsplit_path := tmp_path / "unsplit.json").write_text(json.dumps(tokenizer_config))
    unsplit_pair = TokenizerPair(unsplit_path.read_bytes(), Path(paths[1]).read_bytes())
    texts = EDGE_CASE_TEXTS[1:-1]
    reference = BruteForceAligner(str(unsplit_path), paths[1])
    assert unsplit_pair.groups(unsplit_pair.link(pa.array(texts))).to_pylist() == [
        format_groups(reference.groups(text)) for text in texts
    ]


def test_empty_input_and_counts_from_another_corpus(spark, paths):
    aligner = TokenAligner(spark, *paths)
    empty_df = documents(spark, [])
    counts = aligner.count_links(empty_df)
    assert aligner.align(empty_df, counts).collect() == []
    assert aligner.align(documents(spark, [(1, "the cat")]), counts).first()[:7] == (
        1,
        2,
        2,
        2,
        2,
        0,
        0,
    )
