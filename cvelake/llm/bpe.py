"""Byte-level BPE encoding and decoding using an index of pair positions.

Each task concatenates the uncached words of its partition into one linked list of symbols and indexes
every adjacent pair by merge rank. It then applies the merges in ascending rank order, each vectorized
over all of its positions, and indexes the newly created pairs.
"""

import heapq
import json
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from cvelake.llm.arrays import (
    to_list_array,
    to_string_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_slices_by_bytes,
)
from cvelake.llm.corpus import select_id_and_text
from cvelake.llm.encoding import (
    BATCH_BYTES,
    BatchEncoder,
    build_byte_alphabet,
    cache_per_worker,
    survives_cuts,
)

_TOMBSTONE = -1


def encode_documents(
    documents: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and `token_ids` for every row, including duplicates and null ids, without a shuffle.

    The ids match the output of `tokenizers` with `add_special_tokens=False`; a special token inside
    a text is encoded as its own id. Null or empty text yields no ids. `with_decoded` adds a `decoded`
    column in the same pass, to check that the vocabulary round-trips losslessly.
    """
    codec = cache_per_worker(documents.sparkSession, tokenizer_path, BpeCodec)
    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return select_id_and_text(documents).mapInArrow(
        partial(_encode_batches, codec=codec, with_decoded=with_decoded), schema
    )


def decode_token_ids(
    spark: SparkSession, tokenizer_path: str, ids: str | Column
) -> Column:
    """Decode a column of token id arrays to text, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    codec = cache_per_worker(spark, tokenizer_path, BpeCodec)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec().decode(id_lists)

    return decode(ids)


class BpeCodec:
    """The vocabulary and merges of a `tokenizers` file for plain byte-level BPE."""

    def __init__(self, file: bytes, batch_bytes: int = BATCH_BYTES):
        config = json.loads(file)
        _require_plain_byte_bpe(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._merges = MergeTable(
            [tuple(vocab[token] for token in (*pair, "".join(pair))) for pair in pairs]
        )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use the library's pre-tokenizer, since which characters count as letters depends on the Unicode version.
        self._splitter = ByteLevel(add_prefix_space=False)

        alphabet = build_byte_alphabet()
        self._symbol_of = np.zeros(max(alphabet) + 1, np.int32)
        self._symbol_of[list(alphabet)] = [
            vocab[chr(code_point)] for code_point in alphabet
        ]
        id_to_bytes = {
            token_id: token.translate(alphabet).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )
        self.encoder = BatchEncoder(self._encode_words, True, batch_bytes)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = flatten_bytes(
            self._spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        row_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        texts = to_string_array(
            data, offsets[row_offsets], pa.large_binary()
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. A special token becomes a single-symbol chunk, so it is never merged."""
        chunks, word_offsets, special_ids = [], [0], {}
        for word in words.to_pylist():
            for i, part in enumerate(self._around_specials.split(word)):
                if i % 2:
                    special_ids[len(chunks)] = self._specials[part]
                    chunks.append("!")
                else:
                    chunks.extend(
                        chunk for chunk, _ in self._splitter.pre_tokenize_str(part)
                    )
            word_offsets.append(len(chunks))
        offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
        symbols = self._symbol_of[
            np.frombuffer("".join(chunks).encode("utf-16-le"), "<u2")
        ]
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        merged = PairIndex(symbols, offsets, self._merges).merge_all()
        return to_list_array(
            merged[merged != _TOMBSTONE],
            lengths_to_offsets(merged != _TOMBSTONE)[offsets[word_offsets]],
        )


class MergeTable:
    """BPE merge rules as (left id, right id, merged id) tuples, ordered by rank."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        self.rules = rules
        pair_to_rank = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._pairs = np.array([*sorted(pair_to_rank), np.iinfo(np.int64).max])
        self._ranks = np.array(
            [pair_to_rank.get(pair, -1) for pair in self._pairs.tolist()], np.int32
        )

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        pairs = left_ids.astype(np.int64) << 32 | right_ids
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], -1)


class PairIndex:
    """Linked list of symbol chunks, with the positions of mergeable pairs indexed by rank.

    Deletion is lazy: a position invalidated by an adjacent merge stays indexed and is dropped when its rank is processed.
    """

    def __init__(
        self, symbols: np.ndarray, chunk_offsets: np.ndarray, merges: MergeTable
    ):
        self._merges, self._end = merges, len(symbols)
        self._symbols = np.append(symbols, np.int32(_TOMBSTONE))
        self._next = np.arange(1, self._end + 2, dtype=np.int32)
        self._previous = np.arange(-1, self._end, dtype=np.int32)
        self._next[chunk_offsets - 1] = self._previous[chunk_offsets] = self._end
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._file(np.arange(self._end, dtype=np.int32))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols, each at the position of its first byte."""
        while self._active:
            rank = heapq.heappop(self._active)
            self._apply(
                np.concatenate(self._positions.pop(rank)), *self._merges.rules[rank]
            )
        return self._symbols[:-1]

    def _apply(
        self, positions: np.ndarray, left_id: int, right_id: int, merged_id: int
    ) -> None:
        positions = positions[
            (self._symbols[positions] == left_id)
            & (self._symbols[self._next[positions]] == right_id)
        ]
        if not len(positions):
            return
        if left_id == right_id:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._next[positions]
        self._symbols[positions], self._symbols[right_positions] = merged_id, _TOMBSTONE
        self._next[positions] = next_positions = self._next[right_positions]
        self._previous[next_positions] = positions
        prev_positions = self._previous[positions]
        self._file(
            np.concatenate([positions, prev_positions[prev_positions != self._end]])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs: in a run of identical symbols, keep every other pair, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _file(self, positions: np.ndarray) -> None:
        positions = positions[self._next[positions] != self._end]
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        keys = np.sort(ranks[ranks >= 0].astype(np.int64) << 32 | positions[ranks >= 0])
        keys = keys[np.diff(keys, prepend=-1) > 0]
        rank_starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
        positions = keys.astype(np.int32)
        for rank, (start, end) in zip(
            (keys[rank_starts] >> 32).tolist(),
            pairwise([*rank_starts.tolist(), len(positions)]),
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or not all(map(survives_cuts, config["added_tokens"]))
    ):
        raise ValueError("the file doesn't describe a plain byte-level BPE tokenizer")


def _encode_batches(
    batches: Iterator[pa.RecordBatch], codec: Callable[[], BpeCodec], with_decoded: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["text"], BATCH_BYTES):
            ids = codec().encoder.ids(batch["text"][row_slice])
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "token_ids": ids}
            )
            yield (
                encoded.append_column("decoded", codec().decode(ids))
                if with_decoded
                else encoded
            )
