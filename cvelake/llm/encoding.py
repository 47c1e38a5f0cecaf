"""Tokenization in evenly sized batches, encoding each distinct word only once.

A BPE tokenizer never merges a word with the whitespace or punctuation that follows it, so a text can be split
there without changing its token ids. This bounds the batch size regardless of text length, and most of the
resulting segments are duplicates.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer
from xxhash import xxh3_128_digest

from cvelake.llm.arrays import (
    to_list_array,
    to_string_array,
    crc32_of_lists,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

BATCH_BYTES = 2 << 20
# Capacity of each Python worker's word cache, in token ids. A full cache takes about 80 MB.
MAX_CACHED_IDS = 10_000_000

EncodeFn = Callable[[pa.Array], pa.ListArray]

# Non-ASCII whitespace. A space or newline after one of these continues the same whitespace run.
_MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _MULTIBYTE_SPACES
]
_BOUNDARY_SEARCH_BYTES = 4096

# Tokenizer pipeline steps that are known not to look across word boundaries.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Contains a split point, so it can never occur inside a word.
_WORD_SEPARATOR = "! "
_WORDS_PER_CALL = 64
# Latin, Greek and Cyrillic letters with an optional leading space, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
# This byte never occurs in valid UTF-8 and maps to itself in a byte-level vocabulary.
_UNUSED_BYTE = 0xFF


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BatchEncoder:
    """Applies `encode_fn` to whole texts or, if `split_words` is set, only to uncached words."""

    def __init__(
        self, encode_fn: EncodeFn, split_words: bool, batch_bytes: int = BATCH_BYTES
    ):
        self._encode = WordEncodingCache(encode_fn) if split_words else encode_fn
        self._by_words = split_words
        self._batch_bytes = batch_bytes

    def ids(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        """Return the token ids of each text, with `end_id` appended if given."""
        lengths = np.zeros(len(texts), np.int64)
        id_chunks = [np.empty(0, np.int32)]
        for encoded, indices, offsets in self._batches(texts):
            values, segment_offsets = flatten_lists(encoded.take(indices))
            lengths += np.diff(segment_offsets[offsets])
            id_chunks.append(values)
        if end_id is None:
            return to_list_array(np.concatenate(id_chunks), lengths_to_offsets(lengths))
        return to_list_array(
            np.insert(np.concatenate(id_chunks), np.cumsum(lengths), end_id),
            lengths_to_offsets(lengths + 1),
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without assembling its id list."""
        lengths = np.zeros(len(texts), np.int64)
        for encoded, indices, offsets in self._batches(texts):
            lengths += row_sums(
                pc.list_value_length(encoded).to_numpy()[indices], offsets
            )
        return lengths

    def _batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.ListArray, np.ndarray, np.ndarray]]:
        """Yield, per batch, the ids of the distinct segments, each segment's index into them, and each text's segment offsets."""
        data, offsets = flatten_bytes(texts)
        for start, end in pairwise(self._batch_ends(data, offsets)):
            local_offsets = np.clip(offsets, start, end) - start
            split_points = (
                find_safe_split_points(data[start:end], local_offsets)
                if self._by_words
                else np.unique(local_offsets)
            )
            segments = pc.dictionary_encode(
                to_string_array(data[start:end], split_points)
            )
            yield self._encode(
                segments.dictionary
            ), segments.indices.to_numpy(), np.searchsorted(split_points, local_offsets)

    def _batch_ends(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[int]:
        """Yield batch boundaries, extending each batch from its target size to the next safe split point or end of text."""
        end = 0
        yield end
        while end < len(data):
            target_end = min(end + self._batch_bytes, len(data))
            end = int(offsets[np.searchsorted(offsets, target_end)])
            if self._by_words:
                end = _find_next_split_point(data, target_end, end)
            yield end


class WordEncodingCache:
    """Memoizes `encode_fn` for arrays of distinct words, using a sorted index of their 128-bit hashes."""

    def __init__(self, encode_fn: EncodeFn, most_ids: int = MAX_CACHED_IDS):
        self._encode = encode_fn
        self._ids = np.empty(most_ids, np.int32)
        self._used = 0
        # Columns: high and low hash halves, then start and length of the ids. A sentinel entry keeps every search in bounds.
        self._entries = [
            np.array([-1]).astype(dtype)
            for dtype in (np.uint64, np.uint64, np.int32, np.int32)
        ]

    def __call__(self, words: pa.Array) -> pa.ListArray:
        digests = b"".join(
            map(
                xxh3_128_digest,
                words.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            )
        )
        hashes = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        order = np.argsort(hashes[:, 0])
        (high, low), (cached_high, cached_low, starts, lengths) = (
            hashes[order].T,
            self._entries,
        )
        positions = np.searchsorted(cached_high, high)
        is_miss = (cached_high[positions] != high) | (cached_low[positions] != low)
        hits = positions[~is_miss]
        cached_ids = to_list_array(
            self._ids[concat_ranges(starts[hits], lengths[hits])],
            lengths_to_offsets(lengths[hits]),
        )
        new_ids = self._encode(words.take(order[is_miss]))

        ids, offsets = flatten_lists(new_ids)
        if self._used + len(ids) <= len(self._ids):
            new_entries = (
                high[is_miss],
                low[is_miss],
                self._used + offsets[:-1],
                np.diff(offsets),
            )
            self._entries = [
                np.insert(column, positions[is_miss], values)
                for column, values in zip(self._entries, new_entries)
            ]
            self._ids[self._used : self._used + len(ids)] = ids
            self._used += len(ids)
        else:
            self._make_room()
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.append(order[~is_miss], order[is_miss]))
        )

    def _make_room(self) -> None:
        """Evict the newer half of the cache. Frequent words tend to appear early, so they stay cached."""
        _, _, starts, lengths = self._entries
        keep_mask = starts + lengths <= len(self._ids) // 2
        self._used = int((starts + lengths)[keep_mask].max(initial=0))
        self._entries = [column[keep_mask] for column in self._entries]


def cache_per_worker[T](
    spark: SparkSession, path: str, build_fn: Callable[[bytes], T]
) -> Callable[[], T]:
    """Return a task-side loader that calls `build_fn` on the file's bytes and caches the result per Python worker.

    The file is broadcast, so executors need no local copy. A vocabulary is a few megabytes regardless of corpus size.
    """
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build_fn(cache["file"])
        return cache["built"]

    return get_or_build


def make_encoder_loader(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> Callable[[], BatchEncoder]:
    """Return a task-side encoder loader for a `tokenizers` `.json` file or a `sentencepiece` `.model` file.

    The encoder does not add special tokens, truncate or pad. Special tokens inside a text follow
    the library's default handling.
    """
    build_fn = (
        _build_sentencepiece_encoder
        if path.endswith(".model")
        else _build_tokenizers_encoder
    )
    return cache_per_worker(spark, path, partial(build_fn, batch_bytes=batch_bytes))


def replace_ids_with_checksums(df: DataFrame) -> DataFrame:
    """Replace `token_ids` with `ids_crc32`, the unsigned CRC-32 of the ids serialized as little-endian uint32."""
    passthrough_df = df.drop("token_ids")
    passthrough_cols = passthrough_df.columns

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(passthrough_cols).append_column(
                "ids_crc32", crc32_of_lists(batch["token_ids"])
            )

    return df.mapInArrow(
        add_checksums,
        passthrough_df.withColumn("ids_crc32", F.expr("bigint(NULL)")).schema,
    )


def survives_cuts(special: dict) -> bool:
    """Return whether an added token matches identically before and after a text is split into words."""
    is_context_sensitive = (
        special["single_word"] or special["lstrip"] or special["rstrip"]
    )
    return not is_context_sensitive and not re.search(r"[\s,.]|!$", special["content"])


def find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing their token ids.

    These are text boundaries, a space or newline that starts a whitespace run, and a comma or period
    after a lowercase ASCII letter.
    """
    space_positions = (
        np.flatnonzero(((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] > 32)) + 1
    )
    preceding_bytes = (
        data[np.maximum(space_positions - 2, 0)].astype(np.uint16) << 8
        | data[space_positions - 1]
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[
        space_positions[~np.isin(preceding_bytes, _MULTIBYTE_SPACE_SUFFIXES)]
    ] = True
    punct_positions = (
        np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    )
    is_split_point[
        punct_positions[
            (data[punct_positions - 1] >= ord("a"))
            & (data[punct_positions - 1] <= ord("z"))
        ]
    ] = True
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)


def _find_next_split_point(data: np.ndarray, start: int, end: int) -> int:
    """Return the first safe split point at or after `start` in a text ending at `end`.

    Search windows overlap because a split point depends on the two preceding bytes.
    """
    for pos in range(start, end, _BOUNDARY_SEARCH_BYTES):
        window_start = max(pos - 2, 0)
        split_points = window_start + find_safe_split_points(
            data[window_start : min(pos + _BOUNDARY_SEARCH_BYTES, end)],
            np.empty(0, int),
        )
        if len(candidates := split_points[split_points >= pos]):
            return int(candidates[0])
    return end


def supports_word_splitting(config: dict) -> bool:
    """Return whether every step of a tokenizer gives the same ids when the text is split at word boundaries."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"]
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *leading_steps, last_step = (
        pre_tokenizer.get("pretokenizers", [pre_tokenizer]) if pre_tokenizer else [{}]
    )
    is_byte_level = (
        last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
    )
    return (
        is_byte_level
        and (
            leading_steps == [_SPLIT_PRE_TOKENIZER]
            or not leading_steps
            and last_step.get("use_regex", True)
        )
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and not config["model"].get("dropout")
        and all(map(survives_cuts, config["added_tokens"]))
    )


def build_byte_alphabet() -> dict[int, int]:
    """Map each code point of a byte-level vocabulary to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def load_tokenizer(file: bytes) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    # Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def make_encode_fn(tokenizer: Tokenizer, split_words: bool) -> EncodeFn:
    """Return a function that encodes whole texts or, if `split_words` is set, many pre-split words per tokenizer call."""
    if not split_words:
        return lambda texts: _encode_with_tokenizer(tokenizer, texts.to_pylist())
    tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
    separator_id = tokenizer.token_to_id(_WORD_SEPARATOR)

    def encode_words(words: pa.Array) -> pa.ListArray:
        lines = [
            _WORD_SEPARATOR.join([*batch, ""])
            for batch in batched(words.to_pylist(), _WORDS_PER_CALL)
        ]
        return _split_on_separator(
            separator_id, _encode_with_tokenizer(tokenizer, lines)
        )

    return encode_words


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encoded_batches = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batched(texts, 64)
    )
    return to_id_list_array(
        encoding.ids for encoding in chain.from_iterable(encoded_batches)
    )


def _split_on_separator(separator_id: int, id_lists: pa.ListArray) -> pa.ListArray:
    """Split the ids into lists terminated by `separator_id`, dropping the separators."""
    ids = id_lists.flatten().to_numpy()
    ends = np.flatnonzero(ids == separator_id)
    return to_list_array(
        ids[ids != separator_id], np.append(0, ends - np.arange(len(ends)))
    )


def _supports_plain_word_fast_path(config: dict) -> bool:
    """Return whether a tokenizer applies only byte-level BPE to plain words and never merges the unused byte.

    Assumes that the tokenizer passes `supports_word_splitting`.
    """
    model = config["model"]
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], config["pre_tokenizer"]["type"], config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and not any(map(model.get, unsupported_options))
        and not any(special["content"].isalpha() for special in config["added_tokens"])
        and [token for token in model["vocab"] if chr(_UNUSED_BYTE) in token]
        == [chr(_UNUSED_BYTE)]
    )


def _make_fast_path_encode_fn(tokenizer: Tokenizer, fallback_fn: EncodeFn) -> EncodeFn:
    """Return a function that passes plain words directly to the BPE model, since preprocessing costs more than the merges."""
    model_tokenizer = Tokenizer(tokenizer.model)
    separator_id = tokenizer.token_to_id(chr(_UNUSED_BYTE))
    alphabet = build_byte_alphabet()
    code_points = np.array(sorted(alphabet, key=alphabet.get), "<u2")

    def encode_words(words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        data, offsets = flatten_bytes(words.filter(is_plain))
        mapped_text = (
            code_points[np.insert(data, offsets[1:], _UNUSED_BYTE)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_CALL]
        lines = [
            mapped_text[start:end]
            for start, end in pairwise([*starts, len(mapped_text)])
        ]
        parts = _split_on_separator(
            separator_id, _encode_with_tokenizer(model_tokenizer, lines)
        ), fallback_fn(words.filter(~is_plain))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(parts[0]) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    return encode_words


def _build_tokenizers_encoder(file: bytes, batch_bytes: int) -> BatchEncoder:
    config = json.loads(file)
    tokenizer = load_tokenizer(file)
    split_words = supports_word_splitting(config)
    encode_fn = make_encode_fn(tokenizer, split_words)
    if split_words and _supports_plain_word_fast_path(config):
        encode_fn = _make_fast_path_encode_fn(tokenizer, encode_fn)
    return BatchEncoder(encode_fn, split_words, batch_bytes)


def _build_sentencepiece_encoder(file: bytes, batch_bytes: int) -> BatchEncoder:
    """Build a whole-text encoder. SentencePiece adds a prefix marker to every input, so texts can't be split."""
    processor = SentencePieceProcessor(model_proto=file)
    return BatchEncoder(
        lambda texts: to_id_list_array(map(processor.encode, texts.to_pylist())),
        False,
        batch_bytes,
    )


def to_id_list_array(rows: Iterator[list[int]]) -> pa.ListArray:
    arrays = [np.array(row, np.int32) for row in rows]
    return to_list_array(
        np.concatenate([np.empty(0, np.int32), *arrays]),
        lengths_to_offsets([len(array) for array in arrays]),
    )
