"""Executor-side steps of suffix-array deduplication: split texts into contexts and sort them.

A *window* is a substring of the minimum length that counts as a duplicate. Its *core* is the quarter
that starts at its minimizer. The minimizer depends only on the window's bytes, so equal windows have
equal cores at the same offset. Consecutive windows usually share a core and form a *context*:

    start                 offset of the first window in its text
    windows               number of windows
    lead                  number of bytes before the core in the first window
    bucket, fingerprint   64-bit hashes of the core and of the whole context
    flanks                the context's bytes, excluding the core
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from cvelake.llm.arrays import flatten_bytes, lengths_to_offsets, offsets_to_row_indices
from cvelake.llm.suffix_arrays import (
    subset_lcp,
    longest_previous_factors,
    suffix_arrays_by_column,
)

# Composite key that identifies a text even if its id is null or duplicated.
TEXT_KEY = ["doc_id", "text_hash"]

_WINDOWS_PER_BLOCK = 1 << 16
_CORE_HASH_BYTES = 8

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class WindowShape:
    """Window dimensions: `length` bytes in total, of which `reach` are outside the core."""

    length: int
    reach: int

    @property
    def core(self) -> int:
        return self.length - self.reach

    def cut_contexts(self, batches: Batches) -> Batches:
        """Assign each window to one context. Runs of equal contexts (periodic text) collapse, counted in `repeats`."""
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            block_starts = range(0, len(data) - self.length + 1, _WINDOWS_PER_BLOCK)
            if blocks := [
                self._contexts_of_block(data, offsets, block_start)
                for block_start in block_starts
            ]:
                contexts = {
                    name: np.concatenate([block[name] for block in blocks])
                    for name in blocks[0]
                }
                yield _build_keyed_batch(batch, contexts.pop("text"), contexts)

    def read_flanks(self, batches: Batches) -> Batches:
        """Explode each text's `contexts` list into one row per context, adding its flanks."""
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            text_indices = offsets_to_row_indices(
                lengths_to_offsets(batch["contexts"].value_lengths().to_numpy())
            )
            exploded = batch["contexts"].flatten()
            contexts = {
                field.name: values.to_numpy()
                for field, values in zip(exploded.type, exploded.flatten())
            }
            starts = offsets[text_indices] + contexts["start"]
            core_starts, ends, view = (
                starts + contexts["lead"],
                starts + contexts["windows"] + self.length - 1,
                data.data,
            )
            bounds = zip(
                starts.tolist(),
                core_starts.tolist(),
                (core_starts + self.core).tolist(),
                ends.tolist(),
            )
            flanks = [
                b"".join((view[start:core_start], view[core_end:end]))
                for start, core_start, core_end, end in bounds
            ]
            yield _build_keyed_batch(
                batch,
                text_indices,
                contexts | {"flanks": pa.array(flanks, pa.binary())},
            )

    def find_repeats(self, contexts: Batches, keep_first: bool) -> Batches:
        """Yield the span covered by each context's repeated windows. The input must be sorted by bucket."""
        for batch in _align_batches_to_buckets(contexts):
            start = batch["start"].to_numpy()
            lead = batch["lead"].to_numpy()
            is_repeated = self._repeated_windows(batch, keep_first)
            rows = np.flatnonzero(is_repeated.any(axis=0))
            first = is_repeated.argmax(axis=0)
            last = self.reach - is_repeated[::-1].argmax(axis=0)
            origin = start + lead - self.reach
            yield _build_keyed_batch(
                batch,
                rows,
                {
                    "start": (origin + first)[rows],
                    "end": (origin + last + self.length)[rows],
                },
            )

    def _contexts_of_block(
        self, data: np.ndarray, offsets: np.ndarray, block_start: int
    ) -> dict[str, np.ndarray]:
        block = data[block_start : block_start + _WINDOWS_PER_BLOCK + self.length - 1]
        core_starts = self._minimizers(block)
        is_boundary = np.concatenate(
            [[True], core_starts[1:] != core_starts[:-1], [True]]
        )
        text_ends = (
            offsets[
                slice(
                    *np.searchsorted(offsets, [block_start, block_start + len(block)])
                )
            ]
            - block_start
        )
        is_boundary[
            np.concatenate([text_ends, text_ends - self.length + 1]).clip(
                0, len(core_starts)
            )
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        text_indices = (
            np.searchsorted(offsets, block_start + boundaries[:-1], "right") - 1
        )
        in_bounds = (
            block_start + boundaries[:-1] + self.length <= offsets[text_indices + 1]
        )
        starts = boundaries[:-1][in_bounds]
        n_windows = np.diff(boundaries)[in_bounds]
        text_indices = text_indices[in_bounds]

        fingerprints = _hash_ranges(block, starts, starts + n_windows + self.length - 1)
        is_run_start = np.ones(len(starts), bool)
        is_run_start[1:] = (fingerprints[1:] != fingerprints[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        starts = starts[is_run_start]
        text_indices = text_indices[is_run_start]
        return {
            "text": text_indices,
            "start": block_start + starts - offsets[text_indices],
            "windows": n_windows[is_run_start].astype(np.int32),
            "lead": (core_starts[starts] - starts).astype(np.int32),
            "bucket": _hash_ranges(
                block, core_starts[starts], core_starts[starts] + self.core
            ),
            "fingerprint": fingerprints[is_run_start],
            "repeats": np.diff(
                np.flatnonzero(is_run_start), append=len(is_run_start)
            ).astype(np.int32),
        }

    def _minimizers(self, block: np.ndarray) -> np.ndarray:
        """Return each window's core start: the leftmost candidate whose leading bytes have the minimum hash."""
        n_candidates = len(block) - self.core + 1
        ngrams = np.ndarray(
            n_candidates, "<u8", np.append(block, np.zeros(8, np.uint8)), strides=1
        )
        sort_keys = ngrams << np.uint64(8 * max(8 - self.core, 0))
        sort_keys *= np.uint64(0x9E3779B97F4A7C15)
        sort_keys &= np.uint64(0xFFFFFFFF00000000)
        sort_keys |= np.arange(n_candidates, dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
            width = width + step
        return sort_keys.astype(np.int32)

    def _repeated_windows(
        self, contexts: pa.RecordBatch, keep_first: bool
    ) -> np.ndarray:
        """Return a mask of the windows to remove, indexed by start column and context.

        Contexts are stacked into a matrix with their cores aligned and each core replaced by its
        hash. Equal windows then start in the same column, so they appear in the same suffix array.
        """
        doc_id, text_hash, start, n_windows, lead, bucket = (
            contexts[name].to_numpy()
            for name in (*TEXT_KEY, "start", "windows", "lead", "bucket")
        )
        first_column = self.reach - lead
        columns = np.arange(2 * self.reach)
        end_column = first_column + n_windows
        flanks = np.zeros((len(start), len(columns)), np.uint8)
        flank_mask = (columns >= first_column[:, None]) & (
            columns < end_column[:, None] + self.reach - 1
        )
        flanks[flank_mask] = flatten_bytes(contexts["flanks"])[0]
        core_hashes = bucket.view(np.uint8).reshape(-1, _CORE_HASH_BYTES)
        strings = np.hstack(
            [flanks[:, : self.reach], core_hashes, flanks[:, self.reach :]]
        )
        min_match_length = self.reach + _CORE_HASH_BYTES
        positions = np.argsort(np.lexsort((start + lead, text_hash, doc_id)))

        is_repeated = np.zeros((self.reach + 1, len(start)), bool)
        for column, order, lcp in suffix_arrays_by_column(strings, self.reach):
            has_match = lcp >= min_match_length
            has_match[:-1] |= has_match[1:]
            candidates = np.flatnonzero(
                has_match & ((first_column <= column) & (column < end_column))[order]
            )
            if len(candidates) > 1:
                rows = order[candidates]
                candidate_lcp = subset_lcp(lcp, candidates)
                lengths, sources = longest_previous_factors(
                    positions[rows], candidate_lcp * (candidate_lcp >= min_match_length)
                )
                is_repeated[column, rows[lengths >= min_match_length]] = True
                if not keep_first:
                    is_repeated[column, rows[sources[lengths >= min_match_length]]] = (
                        True
                    )
        return is_repeated


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    view = data.data
    hashes = [
        xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _build_keyed_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, columns: dict
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in TEXT_KEY} | columns
    )


def _align_batches_to_buckets(batches: Batches) -> Batches:
    """Buffer each batch's last bucket until it is complete, so no bucket is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        buckets = combined["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        pending = [combined[last_bucket_start:]]
        if last_bucket_start:
            yield combined[:last_bucket_start]
    yield from pending
