"""Build and merge stripes within a task (Lin and Dyer, "Data-Intensive Text Processing with MapReduce", 2010).

A stripe holds the next-word counts for one word prefix in one language. Occurrences not attributed
to a word, such as the end of a sentence, are counted under `OTHER_WORDS_KEY`, so a stripe's counts
always sum to the frequency of its prefix.

Most stripes in a batch have only one or two entries, so they are hashed into buckets and shuffled as
*packed rows*, each holding the prefixes, sizes, words and counts of all stripes in a bucket. A packed
prefix starts with its hex-encoded language. Each batch therefore emits at most one row per partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from xxhash import xxh64_intdigest

from cvelake.llm.arrays import (
    to_string_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    iter_slices_by_bytes,
    sum_by_key,
)
from cvelake.llm.words import TokenizedTexts, split_words

PACKED_SCHEMA = "bucket int, prefixes binary, sizes binary, words binary, counts binary"
MERGED_SCHEMA = "prefix string, total long, next map<string, long>"
OTHER_WORDS_KEY = ""

# Phrases never span these delimiters.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"

# SQL expressions for the hash of a phrase's `lang` and `words`, and the bits it sets in its Bloom filter cell.
_HASH_ROTATION_BITS = 21
_BIT_SHIFTS = (40, 46, 52)
PHRASE_HASH = f"""aggregate(words, xxhash64(lang),
    (hash, word) -> (shiftleft(hash, {_HASH_ROTATION_BITS}) | shiftrightunsigned(hash, {64 - _HASH_ROTATION_BITS})) ^ xxhash64(word))"""
BLOOM_FILTER_MASK = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
    for shift in _BIT_SHIFTS
)

_BATCH_BYTES = 6 << 20
_MERGE_BYTES = 16 << 20
_SPARK_SEED = 42
_LOW_32_BITS_MASK = (1 << 32) - 1
_NORMALIZE_TABLE = bytes.maketrans(
    SEGMENT_DELIMITERS, b"\n" * len(SEGMENT_DELIMITERS)
).lower()


@dataclass(frozen=True)
class PrefixFilter:
    """Frequency and skew information that tasks look up by hash for prefixes of `size` words.

    The Bloom filter `cells` matches every frequent prefix. Each `hot` prefix's stripe is salted by word into its
    number of `parts`, and the empty prefix's across all `buckets`. Hash collisions add work but don't affect counts.
    """

    buckets: int
    size: int = 0
    cells: np.ndarray = field(default_factory=lambda: ~np.zeros(1, np.uint64))
    hot: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    parts: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    def may_be_frequent(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.cells[hashes % np.uint64(len(self.cells))]
        return (
            np.bitwise_and.reduce(
                [cells >> (hashes >> shift & 63) for shift in _BIT_SHIFTS]
            )
            & 1
            == 1
        )

    def parts_of(self, hashes: np.ndarray) -> np.ndarray:
        hot_indices = pc.index_in(hashes, pa.array(self.hot)).fill_null(-1).to_numpy()
        return np.append(self.parts, np.uint64(1 if self.size else self.buckets))[
            hot_indices
        ]


class _Stripes(NamedTuple):
    """Stripes in columnar form: stripe `i` has prefix `prefixes[i]` and the next `sizes[i]` `words` and `counts`."""

    prefixes: pa.Array
    sizes: np.ndarray
    words: pa.Array
    counts: np.ndarray


def make_stripes(
    prefixes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate `lang` and `text` rows, a few megabytes at a time, into packed rows with one stripe per prefix part."""
    for batch in batches:
        for rows in iter_slices_by_bytes(batch["text"], _BATCH_BYTES):
            yield _build_packed_stripes(batch[rows], prefixes.value)


def merge_stripes(
    least: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the stripes in packed rows sorted by bucket, holding one bucket in memory at a time.

    Each merged stripe has its `total` and the words with a count of at least `least`.
    """
    runs = (run for batch in batches for run in _split_by_bucket(batch))
    for _, bucket_runs in groupby(runs, lambda run: run["bucket"][0].as_py()):
        pending, remaining_bytes = [], _MERGE_BYTES
        for packed in bucket_runs:
            if remaining_bytes <= 0:
                pending = [_merge_stripes(pending)]
                remaining_bytes = max(_MERGE_BYTES, pending[0].words.nbytes)
            pending.append(_unpack(packed))
            remaining_bytes -= packed.nbytes
        yield _summarize_stripes(_merge_stripes(pending), least)


def _tokenize_segments(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the lowercase words of each segment and the index of each word's source text."""
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZE_TABLE), np.uint8)
    segment_offsets = np.sort(
        np.append(offsets, np.flatnonzero(normalized == ord("\n")))
    )
    words = split_words(to_string_array(normalized, segment_offsets))
    return words, offsets_to_row_indices(
        words.offsets[np.searchsorted(segment_offsets, offsets)]
    )


def _build_packed_stripes(
    batch: pa.RecordBatch, prefixes: PrefixFilter
) -> pa.RecordBatch:
    size = prefixes.size
    languages = batch["lang"].dictionary_encode()
    words, text_indices = _tokenize_segments(batch["text"])
    lang_codes = languages.indices.to_numpy()[text_indices]
    other_code = len(words.spellings)
    vocab = pa.concat_arrays(
        [words.spellings.cast(pa.string()), pa.array([OTHER_WORDS_KEY])]
    )
    codes = np.append(words.codes, np.full(size + 1, other_code, np.int32))
    word_hashes = _spark_xxhash64(vocab)

    hashes = _spark_xxhash64(languages.dictionary)[lang_codes]
    for i in range(size):
        hashes = (
            hashes << _HASH_ROTATION_BITS | hashes >> 64 - _HASH_ROTATION_BITS
        ) ^ word_hashes[codes[i : i + len(hashes)]]
    is_frequent = np.append(prefixes.may_be_frequent(hashes), True)
    remaining_words = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        len(hashes)
    )
    starts = np.flatnonzero((remaining_words >= size) & is_frequent[:-1])
    # Apriori pruning: an n-gram can't be more frequent than its suffix without the first word.
    next_codes = np.where(
        (remaining_words[starts] > size) & is_frequent[starts + 1],
        codes[starts + size],
        other_code,
    )

    stripe_ids = _factorize(
        lang_codes[starts], *(codes[starts + i] for i in range(size))
    )
    start_by_stripe = np.empty(stripe_ids.max(initial=-1) + 1, np.int64)
    start_by_stripe[stripe_ids] = starts
    entries, counts = np.unique(
        stripe_ids.astype(np.int64) << 32 | next_codes, return_counts=True
    )
    starts, next_codes = start_by_stripe[entries >> 32], entries & _LOW_32_BITS_MASK
    buckets = (
        hashes[starts] + word_hashes[next_codes] % prefixes.parts_of(hashes[starts])
    ) % prefixes.buckets
    buckets, order = np.divmod(
        np.sort(buckets.astype(np.int64) << 32 | np.arange(len(buckets))), 1 << 32
    )
    starts, next_codes, counts = starts[order], next_codes[order], counts[order]

    entry_offsets = _run_offsets(buckets)
    stripe_offsets = _run_offsets(buckets, starts)
    prefix_starts = starts[stripe_offsets[:-1]]
    hex_langs = pa.array(
        lang.encode().hex() for lang in languages.dictionary.to_pylist()
    )
    prefix_tokens = [
        hex_langs.take(lang_codes[prefix_starts]),
        *(vocab.take(codes[prefix_starts + i]) for i in range(size)),
    ]
    stripe_columns = pc.binary_join_element_wise(*prefix_tokens, " "), np.diff(
        stripe_offsets
    )
    packed = [
        *(
            _pack(column, np.searchsorted(stripe_offsets, entry_offsets))
            for column in stripe_columns
        ),
        *(_pack(column, entry_offsets) for column in (vocab.take(next_codes), counts)),
    ]
    return pa.record_batch(
        [buckets[entry_offsets[:-1]].astype(np.int32), *packed],
        ["bucket", *_Stripes._fields],
    )


def _spark_xxhash64(strings: pa.Array) -> np.ndarray:
    """Hash each string to match Spark's `xxhash64`."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxh64_intdigest(string, _SPARK_SEED) for string in encoded], np.uint64
    )


def _factorize(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Assign a small integer code to each distinct combination of column values."""
    for other in others:
        first = pc.dictionary_encode(
            first.astype(np.int64) << 32 | other
        ).indices.to_numpy()
    return first


def _run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal `keys`, followed by the end offset of the last run."""
    is_run_start = np.any([np.diff(key, prepend=-1) != 0 for key in keys], axis=0)
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def _pack(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each run of values as newline-terminated strings or 32-bit integers."""
    if isinstance(values, np.ndarray):
        data = values.astype("<i4").view(np.uint8)
        byte_offsets = 4 * offsets
    else:
        data, line_offsets = flatten_bytes(
            pc.binary_join_element_wise(values, "", "\n")
        )
        byte_offsets = line_offsets[offsets]
    return to_string_array(data, byte_offsets, pa.large_binary()).cast(pa.binary())


def _unpack(packed: pa.RecordBatch) -> _Stripes:
    """Deserialize packed rows. Prefixes and words keep their trailing newlines."""
    prefixes, sizes, words, counts = (
        flatten_bytes(packed[name])[0] for name in _Stripes._fields
    )
    prefixes, words = (
        to_string_array(text, np.append(0, np.flatnonzero(text == 10) + 1))
        for text in (prefixes, words)
    )
    return _Stripes(prefixes, sizes.view("<i4"), words, counts.view("<i4"))


def _split_by_bucket(packed: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        packed[start:end]
        for start, end in pairwise(_run_offsets(packed["bucket"].to_numpy()))
    )


def _merge_stripes(parts: list[_Stripes]) -> _Stripes:
    """Sum the counts by prefix and word."""
    prefixes, sizes, words, counts = zip(*parts)
    prefixes, words = (
        pa.concat_arrays(strings).dictionary_encode() for strings in (prefixes, words)
    )
    stripe_ids = np.repeat(
        prefixes.indices.to_numpy().astype(np.int64), np.concatenate(sizes)
    )
    entries, sums = sum_by_key(
        stripe_ids << 32 | words.indices.to_numpy(), np.concatenate(counts)
    )
    return _Stripes(
        prefixes.dictionary,
        np.bincount(entries >> 32),
        words.dictionary.take(entries & _LOW_32_BITS_MASK),
        sums,
    )


def _summarize_stripes(stripes: _Stripes, least: int) -> pa.RecordBatch:
    offsets = lengths_to_offsets(stripes.sizes)
    is_word = pc.not_equal(stripes.words, f"{OTHER_WORDS_KEY}\n")
    frequent_indices = np.flatnonzero(
        (stripes.counts >= least) & is_word.to_numpy(zero_copy_only=False)
    )
    lines = stripes.prefixes, stripes.words.take(frequent_indices)
    prefixes, words = (
        pc.ascii_rtrim(strings, "\n").cast(pa.string()) for strings in lines
    )
    next_counts = pa.MapArray.from_arrays(
        np.searchsorted(frequent_indices, offsets).astype(np.int32),
        words,
        stripes.counts[frequent_indices],
    )
    return pa.record_batch(
        dict(prefix=prefixes, total=row_sums(stripes.counts, offsets), next=next_counts)
    )
