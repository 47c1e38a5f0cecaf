"""MinHash labels and their prefix tries (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree assigns a text a label of `depth` digits, each a 16-bit MinHash of its shingles. Two texts
with Jaccard similarity `s` share a prefix of `d` digits with probability `s ** d`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from cvelake.llm.arrays import lengths_to_offsets, concat_ranges
from cvelake.llm.words import ngram_counts

DIGIT_BYTES = 2

_SHINGLES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class LshForest:
    trees: int = 32
    depth: int = 8
    seed: int = 0

    def recall(self, similarity: float, digits: int) -> float:
        """Return the probability that two texts with this similarity share a `digits`-digit prefix in any tree."""
        return 1 - (1 - similarity**digits) ** self.trees

    def shortest_prefix(self, similarity: float, target_recall: float) -> int:
        """Return the prefix length the search must shorten to in order to reach `target_recall` at this similarity."""
        for digits in range(self.depth, 0, -1):
            if self.recall(similarity, digits) >= target_recall:
                return digits
        raise ValueError(
            f"{self.trees} trees can't reach a recall of {target_recall} at a similarity of {similarity}"
        )

    def shingles(
        self, texts: pa.Array, shingle_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of every shingle and each text's offsets into those hashes."""
        padding = [b""] * shingle_words
        padded_hashes = [
            _hash_words(text.split() + padding)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        word_offsets = lengths_to_offsets(list(map(len, padded_hashes)))
        word_hashes = np.concatenate([*padded_hashes, _hash_words(padding)])
        hash_sums = np.zeros(word_offsets[-1], np.uint64)
        for position, multiplier in enumerate(self._odd_numbers("word", shingle_words)):
            hash_sums += word_hashes[position : position + len(hash_sums)] * multiplier
        shingle_counts = ngram_counts(
            np.diff(word_offsets) - len(padding), shingle_words, pad_short=True
        )
        hash_sums = hash_sums[concat_ranges(word_offsets[:-1], shingle_counts)]
        return (hash_sums ^ hash_sums >> np.uint64(32)) * self._odd_numbers(
            "mix", 1
        ), lengths_to_offsets(shingle_counts)

    def sign(
        self, texts: pa.Array, shingle_words: int, digits: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's MinHash signature and its shingle count, including duplicates.

        A signature is a row of bytes holding the labels of all trees, concatenated in order.
        If `digits` is set, only that many leading digits of each label are computed.
        """
        hashes, offsets = self.shingles(texts, shingle_words)
        multipliers = (
            self._odd_numbers("digit", self.trees * self.depth)
            .reshape(self.trees, -1)[:, :digits]
            .ravel()
        )
        min_hashes = _compute_min_hashes(
            (hashes >> np.uint64(32)).astype(np.uint32),
            offsets,
            multipliers.astype(np.uint32),
        )
        return np.ascontiguousarray(min_hashes.T, "<u2").view(np.uint8), np.diff(
            offsets
        )

    def matching_pairs(
        self,
        labels: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        candidate_mask: np.ndarray,
        min_prefix_length: int,
    ) -> np.ndarray:
        """Return a mask of the candidate pairs of `left` and `right` rows of `labels` that share a node in any tree.

        A tree is represented by its sorted labels, and a node by a run of labels with a common prefix.
        The search starts at the leaves and shortens a text's prefixes, down to `min_prefix_length`
        digits, only while that text has unmatched candidate pairs.
        """
        digits = (
            labels.view(">u2")
            .reshape(len(labels), self.trees, self.depth)
            .transpose(2, 1, 0)
        )
        sort_order = np.lexsort(digits[::-1])
        sorted_digits = np.take_along_axis(digits, sort_order[None], axis=2)
        common_prefix_lengths = np.logical_and.accumulate(
            sorted_digits[:, :, 1:] == sorted_digits[:, :, :-1]
        ).sum(axis=0)
        unmatched = candidate_mask.copy()
        node_ids = np.zeros(sort_order.shape, np.int32)
        for prefix_length in range(self.depth, min_prefix_length - 1, -1):
            rows = np.flatnonzero(unmatched.any(axis=1))
            columns = np.flatnonzero(unmatched.any(axis=0))
            if not len(rows):
                break
            np.put_along_axis(
                node_ids,
                sort_order[:, 1:],
                np.cumsum(common_prefix_lengths < prefix_length, axis=1),
                axis=1,
            )
            unmatched[np.ix_(rows, columns)] &= (
                node_ids[:, left[rows], None] != node_ids[:, None, right[columns]]
            ).all(axis=0)
        return candidate_mask & ~unmatched

    def _odd_numbers(self, namespace: str, count: int) -> np.ndarray:
        keys = (f"{namespace} {index}".encode() for index in range(count))
        return np.array(
            [xxh3_64_intdigest(key, self.seed) | 1 for key in keys], np.uint64
        )


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _compute_min_hashes(
    values: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the minimum of `multiplier * value` per multiplier and row, using chunks that fit in the CPU cache."""
    min_hashes = np.full(
        (len(multipliers), len(offsets) - 1), np.iinfo(np.uint32).max, np.uint32
    )
    for start in range(0, len(values), _SHINGLES_PER_CHUNK):
        chunk = values[start : start + _SHINGLES_PER_CHUNK]
        chunk_offsets = np.clip(offsets - start, 0, len(chunk))
        rows = np.flatnonzero(np.diff(chunk_offsets))
        row_starts, products = chunk_offsets[rows], np.empty_like(chunk)
        chunk_minima = [
            np.minimum.reduceat(
                np.multiply(chunk, multiplier, out=products), row_starts
            )
            for multiplier in multipliers
        ]
        min_hashes[:, rows] = np.minimum(min_hashes[:, rows], chunk_minima)
    return min_hashes
