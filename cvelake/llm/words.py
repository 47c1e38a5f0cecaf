"""Tokenize a batch of texts into words and word n-grams, encoded as collision-free integer codes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cvelake.llm.arrays import (
    to_string_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text `i` consists of `spellings[codes[offsets[i]:offsets[i + 1]]]`."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 32) | (data - np.uint8(9) <= 4)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text on ASCII whitespace and dictionary-encode the words."""
    data, text_offsets = flatten_bytes(texts)
    in_word = ~is_whitespace(data)
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[text_offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    word_bytes = data[in_word]
    encoded = pc.dictionary_encode(
        to_string_array(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        )
    )
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
    )


def word_ngrams(
    words: TokenizedTexts, n: int, pad_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of word codes per n-gram, and the row offsets of each text.

    With `pad_short`, a non-empty text with fewer than `n` words produces one row padded with -1.
    """
    lengths = np.diff(words.offsets)
    counts = ngram_counts(lengths, n, pad_short)
    starts = words.offsets[:-1] + n * np.arange(len(lengths))
    padded = np.full(len(words.codes) + n * len(words.offsets), -1, np.int32)
    padded[np.arange(len(words.codes)) + n * offsets_to_row_indices(words.offsets)] = (
        words.codes
    )
    return np.lib.stride_tricks.sliding_window_view(padded, n)[
        concat_ranges(starts, counts)
    ], lengths_to_offsets(counts)


def ngram_counts(lengths: np.ndarray, n: int, pad_short: bool) -> np.ndarray:
    """Return the number of n-grams that `word_ngrams` produces for texts with the given word counts."""
    return np.maximum(lengths - n + 1, (lengths > 0) if pad_short else 0)


def factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Return a zero-based integer code for each matrix row, with equal rows sharing a code."""
    rows = np.ascontiguousarray(rows)
    packed = pa.Array.from_buffers(
        pa.binary(rows.shape[1] * rows.itemsize), len(rows), [None, pa.py_buffer(rows)]
    )
    return pc.dictionary_encode(packed).indices.to_numpy()
