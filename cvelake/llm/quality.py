"""Filter out documents whose compression ratio is outside the expected range for prose.

Repetitive text compresses far better than prose, and encoded or random text far worse. Longer prose
also compresses better, so the accepted band depends on the text length. Fixed-size chunks are checked
too, since a document that is half repetition and half noise can have a normal overall ratio.
Compressibility varies by language and genre, so `fit_compression_bands` fits the thresholds to the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cvelake.functions.sql import columns
from cvelake.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    iter_slices_by_bytes,
)
from cvelake.llm.corpus import select_id_and_text, sanitize_text
from cvelake.llm.words import TokenizedTexts, factorize_rows, split_words, word_ngrams

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_BATCH_BYTES = 1 << 20
# Resolution of the histogram used to fit the bands. It has on the order of 10,000 cells for any corpus.
_CLASSES_PER_OCTAVE = 4
_BINS_PER_OCTAVE = 400
# Window size, in length groups, of the rolling median that smooths the thresholds.
_NUM_NEIGHBOURS = 5
_FAILS_WORD_RULES = "coalesce(rejection IN ('too_short', 'repeated_words'), false)"
_METRICS_SCHEMA = """struct<
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_bytes long,
    compression_ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long,
    symbol_laden boolean, rejection string
>"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A compression ratio is the Zstandard frame size divided by the text size."""

    least_words: int = 10
    most_repeated_percent: int = 20
    # (length in bytes, min ratio, max ratio), interpolated on log length. The defaults are wide enough
    # for any prose, with an upper bound below base64's 0.75 once frame overhead is negligible.
    bands: tuple[tuple[float, float, float], ...] = (
        (16, 0.60, 1.70),
        (64, 0.50, 1.25),
        (256, 0.40, 0.92),
        (1 << 10, 0.30, 0.72),
        (4 << 10, 0.24, 0.67),
        (16 << 10, 0.20, 0.64),
        (1 << 20, 0.16, 0.60),
    )
    chunk_bytes: int = 1024
    most_odd_chunks_percent: int = 40
    level: int = 3
    most_symbols_per_100_words: int = 25

    def band(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted compression ratios for the given text lengths."""
        sizes, min_ratios, max_ratios = zip(*self.bands)
        log_size = np.log(np.maximum(n_bytes, 1))
        return np.interp(log_size, np.log(sizes), min_ratios), np.interp(
            log_size, np.log(sizes), max_ratios
        )


def fit_compression_bands(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    iqr_multiplier: float = 3.0,
    least_texts: int = 60,
) -> QualityRules:
    """Return `rules` with bands fitted to the distinct texts in `documents` that pass the word rules.

    Texts are grouped by length, with at least `least_texts` per group. Each band is the group's Tukey
    outer fences: its interquartile range, extended by `iqr_multiplier` times that width on either side.
    A rolling median corrects any group dominated by near-duplicates of one text. The existing bands are
    retained for lengths far outside the corpus range, or for all lengths if there are too few texts for one group.
    """
    metrics = F.inline(F.array(_metrics_column(F.col("text"), rules)))
    metrics_df = select_id_and_text(documents).select(
        F.xxhash64("text").alias("hash"), metrics
    )
    ratios_df = metrics_df.filter(f"n_bytes > 0 AND NOT {_FAILS_WORD_RULES}").select(
        "hash", "n_bytes", "compression_ratio"
    )
    bin_cols = columns(
        size=f"floor({_CLASSES_PER_OCTAVE} * log2(n_bytes))",
        bin=f"floor({_BINS_PER_OCTAVE} * log2(compression_ratio))",
    )
    histogram = np.array(
        sorted(ratios_df.distinct().groupBy(*bin_cols).count().collect()), np.int64
    ).reshape(-1, 3)
    groups = [group.T for group in _group_length_classes(histogram, least_texts)]
    if not groups:
        return rules
    padded = np.pad(
        list(_outlier_bounds(groups, iqr_multiplier)),
        [(_NUM_NEIGHBOURS // 2,) * 2, (0, 0)],
        mode="edge",
    )
    fitted = np.median(
        np.lib.stride_tricks.sliding_window_view(padded, _NUM_NEIGHBOURS, axis=0),
        axis=2,
    ).tolist()
    fallback_bands = (
        band
        for band in rules.bands
        if not fitted[0][0] / 2 < band[0] < 2 * fitted[-1][0]
    )
    return replace(rules, bands=tuple(sorted([*map(tuple, fitted), *fallback_bands])))


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics, a pass flag and a rejection reason for every row, including duplicates and null ids.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier
    line, and `n_repeat_words` counts words in 5-grams that occur more than once.
    `base_failed` flags too few words (including null or empty text) or too many repeated words.
    `rejection` is the first rule that fails, or null if the row is `kept`. Ratio bounds are inclusive.
    Short text padded with symbols compresses like prose, so `symbol_laden` flags it independently of `kept`.
    """
    metrics_df = select_id_and_text(documents).select(
        "doc_id", _metrics_column(F.col("text"), rules).alias("measures")
    )
    return metrics_df.select("doc_id", "measures.*").selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"{_FAILS_WORD_RULES} AS base_failed",
        "rejection IS NULL AS kept",
        *(
            "rejection",
            "n_bytes",
            "compression_ratio",
            "n_chunks",
            "n_repetitive_chunks",
            "n_incompressible_chunks",
        ),
        "symbol_laden",
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to rows that pass `assess_quality` and aren't `symbol_laden`. Preserves all columns and doesn't shuffle."""
    metrics = _metrics_column(sanitize_text(), rules)
    return documents.filter(
        F.exists(
            F.array(metrics),
            lambda row: row["rejection"].isNull() & ~row["symbol_laden"],
        )
    )


def _metrics_column(text: Column, rules: QualityRules) -> Column:
    @F.arrow_udf(_METRICS_SCHEMA)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_metrics(texts[rows], rules)
                for rows in iter_slices_by_bytes(texts, _BATCH_BYTES)
            ]
        )

    return metrics_udf(text)


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    data, offsets = flatten_bytes(texts)
    words = split_words(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": row_sums(
            pc.utf8_length(words.spellings).to_numpy()[words.codes], words.offsets
        ),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets)),
        "n_dup_lines": np.array(
            [
                _count_duplicate_lines(data[start:end].tobytes())
                for start, end in pairwise(offsets)
            ]
        ),
        "n_repeat_words": _count_repeated_words(words),
    } | _compression_metrics(data, offsets, rules)
    metrics["symbol_laden"] = (
        100 * metrics["n_symbols"]
        > rules.most_symbols_per_100_words * metrics["n_words"]
    )
    return pa.StructArray.from_arrays(
        [*metrics.values(), _rejection_reasons(metrics, rules)], [*metrics, "rejection"]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    ngrams, offsets = word_ngrams(words, REPEAT_WINDOW)
    codes = factorize_rows(np.column_stack([offsets_to_row_indices(offsets), ngrams]))
    starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[
        np.bincount(codes)[codes] > 1
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for i in range(REPEAT_WINDOW):
        is_repeated[starts + i] = True
    return row_sums(is_repeated, words.offsets)


def _compression_metrics(
    data: np.ndarray, offsets: np.ndarray, rules: QualityRules
) -> dict[str, np.ndarray]:
    """Compute text and chunk metrics. The last chunk overlaps to stay full size; texts under one chunk have none."""
    n_bytes = np.diff(offsets)
    chunk_size = rules.chunk_bytes
    n_chunks = np.where(n_bytes < chunk_size, 0, -(-n_bytes // chunk_size))
    chunk_offsets = lengths_to_offsets(n_chunks)
    text_indices = offsets_to_row_indices(chunk_offsets)
    ends = np.minimum(
        offsets[text_indices]
        + chunk_size * concat_ranges(np.ones_like(n_chunks), n_chunks),
        offsets[text_indices + 1],
    )
    chunk_ratios, (min_ratio, max_ratio) = _compression_ratios(
        data, ends - chunk_size, ends, rules.level
    ), rules.band(chunk_size)
    return {
        "n_bytes": n_bytes,
        "compression_ratio": _compression_ratios(
            data, offsets[:-1], offsets[1:], rules.level
        ),
        "n_chunks": n_chunks,
        "n_repetitive_chunks": row_sums(chunk_ratios < min_ratio, chunk_offsets),
        "n_incompressible_chunks": row_sums(chunk_ratios > max_ratio, chunk_offsets),
    }


def _compression_ratios(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, level: int
) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(level=level, write_content_size=False)
    sizes = [
        len(compressor.compress(data[start:end]))
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.where(ends > starts, np.array(sizes) / np.maximum(ends - starts, 1), 1.0)


def _group_length_classes(
    histogram: np.ndarray, least_texts: int
) -> Iterator[np.ndarray]:
    """Yield groups of consecutive length classes with at least `least_texts` texts. The last includes the remainder."""
    cum_counts = lengths_to_offsets(histogram[:, 2])
    start = 0
    for end in np.flatnonzero(np.diff(histogram[:, 0], append=-1)) + 1:
        if (
            cum_counts[end] - cum_counts[start] >= least_texts
            and not 0 < cum_counts[-1] - cum_counts[end] < least_texts
        ):
            yield histogram[start:end]
            start = end


def _outlier_bounds(
    groups: list[np.ndarray], iqr_multiplier: float
) -> Iterator[np.ndarray]:
    """Yield each group's typical length and its lower and upper ratio bounds.

    Ratios decrease with length even within a group, so they are detrended to avoid inflating the spread.
    """
    quantile = partial(np.quantile, method="inverted_cdf")
    sizes = [np.average(classes, weights=counts) for classes, _, counts in groups]
    medians = [quantile(bins, 0.5, weights=counts) for _, bins, counts in groups]
    for (classes, bins, counts), size, median in zip(groups, sizes, medians):
        q1, q3 = quantile(
            bins - np.interp(classes, sizes, medians), [0.25, 0.75], weights=counts
        ) + [0, 1]
        bounds = (
            median + np.array([q1, q3]) + iqr_multiplier * np.array([q1 - q3, q3 - q1])
        )
        yield 2 ** np.append(
            (size + 0.5) / _CLASSES_PER_OCTAVE, bounds / _BINS_PER_OCTAVE
        )


def _rejection_reasons(metrics: dict[str, np.ndarray], rules: QualityRules) -> pa.Array:
    min_ratios, max_ratios = rules.band(metrics["n_bytes"])
    n_outlier_chunks = (
        metrics["n_repetitive_chunks"] + metrics["n_incompressible_chunks"]
    )
    failures = {
        "too_short": metrics["n_words"] < rules.least_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > rules.most_repeated_percent * metrics["n_words"],
        "repetitive": metrics["compression_ratio"] < min_ratios,
        "incompressible": metrics["compression_ratio"] > max_ratios,
        "odd_chunks": 100 * n_outlier_chunks
        > rules.most_odd_chunks_percent * metrics["n_chunks"],
    }
    return pc.case_when(
        pa.StructArray.from_arrays(list(failures.values()), list(failures)), *failures
    )
