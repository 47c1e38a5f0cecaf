"""Toxicity scoring with a chain of linear classifiers (Read et al., "Classifier Chains", 2009).

Each category has a logistic regression model whose features are its indicator terms, the text length,
and the predicted probabilities of the preceding categories. Training uses out-of-fold predictions
for those probabilities, so that later models learn how reliable they are on unseen text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cvelake.functions.sql import columns
from cvelake.llm.arrays import (
    to_list_array,
    flatten_lists,
    offsets_to_row_indices,
    iter_slices_by_bytes,
)
from cvelake.llm.corpus import materialize, select_id_and_text, sanitize_text
from cvelake.llm.logistic import Features, fit_logistic, sigmoid
from cvelake.llm.words import split_words

# Word prefixes of these lengths are also terms, so that inflected and compound forms share features.
STEM_LENGTHS = (4, 6)

_BATCH_BYTES = 2 << 20
_TYPICAL_WORD_COUNT = 300


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a classifier chain.

    Training uses at most `most_rows` labelled texts, sampled by hash. Only their indicator term counts
    are collected to the driver. A term is an indicator for a category if its log-likelihood ratio is
    at least `least_evidence`, and every such term is used.
    """

    most_rows: int = 20_000
    least_evidence: float = 15.0
    folds: int = 4
    penalty: float = 0.3


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Each category has weights for the `terms`, intercept, text length and preceding categories."""

    categories: tuple[str, ...]
    terms: tuple[str, ...]
    weights: tuple[np.ndarray, ...]

    def probabilities(self, text: Column) -> Column:
        """Return an array column with the probability of each category. `text` must not be null."""

        @F.arrow_udf("array<double>")
        def predict(texts: pa.Array) -> pa.Array:
            terms = pa.array(self.terms, pa.large_string())
            probs = np.vstack(
                [
                    self._predict(texts[rows], terms)
                    for rows in iter_slices_by_bytes(texts, _BATCH_BYTES)
                ]
            )
            return to_list_array(
                probs.ravel(), np.arange(len(texts) + 1) * len(self.categories)
            )

        return predict(text)

    def _predict(self, texts: pa.Array, terms: pa.Array) -> np.ndarray:
        term_counts = _count_terms(texts, terms)
        features = term_counts.features()
        for weights in self.weights:
            features = features.with_column(sigmoid(features.times(weights)))
        return (
            features.dense[:, -len(self.weights) :] * (term_counts.n_words > 0)[:, None]
        )


class _TermCounts(NamedTuple):
    """A sparse document-term matrix.

    Text `rows[i]` contains `terms[found[i]]` `counts[i]` times. `n_words` is the word count of each text.
    """

    terms: Sequence[str] | pa.Array
    rows: np.ndarray
    found: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    def features(self) -> Features:
        """Build length-normalized, log-scaled term frequencies, plus intercept and log-length columns."""
        relative_length = (self.n_words + 10) / _TYPICAL_WORD_COUNT
        values = np.log1p(self.counts) / relative_length[self.rows] ** 0.25
        dense = np.column_stack(
            [np.ones(len(relative_length)), np.log(relative_length)]
        )
        return Features(self.rows, self.found, values, len(self.terms), dense)


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit one model per category, in order. `labels` has `doc_id` and a 0/1 column for each of the `categories`.

    Texts are deduplicated, keeping the maximum label per category. A null label excludes the row from
    that category only. A category with no positive examples gets a probability near 0 for every text.
    """
    sample = _training_sample(documents, labels, categories, config)
    terms, term_masks = _select_indicator_terms(sample, len(categories), config)
    schema = "text_hash long, fold int, labels array<int>, n_words long, terms array<long>, counts array<long>"
    rows = (
        sample.mapInArrow(partial(_extract_features, terms=terms), schema)
        .toArrow()
        .sort_by("text_hash")
    )
    rows = {name: rows[name].combine_chunks() for name in rows.column_names}
    (term_ids, offsets), counts = (
        flatten_lists(rows["terms"]),
        flatten_lists(rows["counts"])[0],
    )
    features = _TermCounts(
        terms,
        offsets_to_row_indices(offsets),
        term_ids,
        counts,
        rows["n_words"].to_numpy(),
    ).features()
    folds = rows["fold"].to_numpy()
    targets = flatten_lists(rows["labels"])[0].reshape(-1, len(categories)).T

    weights = []
    for target, (*fold_masks, overall_mask) in zip(targets, term_masks):
        weights.append(
            fit_logistic(
                features.only(overall_mask), target, target >= 0, config.penalty
            )
        )
        if len(weights) < len(categories):
            out_of_fold_probs = np.zeros(len(target))
            for fold, mask in enumerate(fold_masks):
                fold_weights = fit_logistic(
                    features.only(mask),
                    target,
                    (target >= 0) & (folds != fold),
                    config.penalty,
                )
                out_of_fold_probs[folds == fold] = sigmoid(
                    features.times(fold_weights)
                )[folds == fold]
            features = features.with_column(out_of_fold_probs)
    return ClassifierChain(tuple(categories), terms, tuple(weights))


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `toxic`, `score` and per-category `probabilities` for every row, without a shuffle.

    `score` is the probability of the chain's last category, and `toxic` is true if it is at least
    `threshold`. A text with no words scores 0. Duplicate rows and null ids are scored like any other.
    """
    scored = select_id_and_text(documents).select(
        "doc_id", chain.probabilities(F.col("text")).alias("found")
    )
    score = F.element_at("found", -1)
    category_names = F.lit(list(chain.categories))
    return scored.select(
        "doc_id",
        (score >= threshold).alias("toxic"),
        score.alias("score"),
        F.map_from_arrays(category_names, "found").alias("probabilities"),
    )


def drop_toxic(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` classifies as toxic, preserving all columns."""
    return documents.filter(
        F.element_at(chain.probabilities(sanitize_text()), -1) < threshold
    )


def _training_sample(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    """Sample distinct labelled texts as `text`, `text_hash`, `labels` (-1 if unknown) and `fold`.

    Only the sampled keys and labels, at most `most_rows` rows, are broadcast.
    """
    texts = select_id_and_text(documents).withColumn("text_hash", F.xxhash64("text"))
    label_cols = [f"label_{index}" for index in range(len(categories))]
    flags = labels.select(
        "doc_id", *((labels[name].cast("int") > 0).cast("int") for name in categories)
    )
    labelled = texts.drop("text").join(
        flags.toDF("doc_id", *label_cols).dropna(how="all", subset=label_cols), "doc_id"
    )
    max_labels = ", ".join(f"nvl(max({name}), -1)" for name in label_cols)
    deduplicated = labelled.groupBy("text_hash").agg(
        *columns(doc_id="min(doc_id)", labels=f"array({max_labels})")
    )
    sampled_keys = F.broadcast(
        deduplicated.orderBy("text_hash").limit(config.most_rows)
    )
    sample = texts.join(sampled_keys, ["doc_id", "text_hash"]).dropDuplicates(
        ["text_hash"]
    )
    return materialize(
        sample.selectExpr(
            "text",
            "text_hash",
            "labels",
            f"int(pmod(text_hash, {config.folds})) AS fold",
        )
    )


def _select_indicator_terms(
    sample: DataFrame, n_categories: int, config: TrainingConfig
) -> tuple[tuple[str, ...], np.ndarray]:
    """Return the selected terms and a boolean mask indexed by category, held-out fold and term.

    The last entry on the fold axis is the selection with no fold held out.
    """
    count_exprs = {
        f"n_{fold}_{category}_{label}": f"nvl(sum(if(fold = {fold} AND labels[{category}] = {label}, texts, 0)), 0)"
        for fold, category, label in product(
            range(config.folds), range(n_categories), (0, 1)
        )
    }
    totals = sample.withColumn("texts", F.lit(1)).agg(*columns(**count_exprs)).first()

    def build_score_expr(category: int, held_out_fold: int) -> str:
        train_folds = [fold for fold in range(config.folds) if fold != held_out_fold]
        negative_cols, positive_cols = (
            [f"n_{fold}_{category}_{label}" for fold in train_folds] for label in (0, 1)
        )
        class_sizes = (
            sum(totals[name] for name in names)
            for names in (positive_cols, negative_cols)
        )
        return _likelihood_ratio(
            f"({' + '.join(positive_cols)})",
            f"({' + '.join(negative_cols)})",
            *class_sizes,
        )

    doc_freqs = sample.mapInArrow(
        _tally, "term string, fold int, labels array<int>, texts long"
    )
    score_exprs = ", ".join(
        build_score_expr(c, fold)
        for c in range(n_categories)
        for fold in range(config.folds + 1)
    )
    scored = (
        doc_freqs.groupBy("term")
        .agg(*columns(**count_exprs))
        .selectExpr("term", f"array({score_exprs}) AS evidence")
    )
    selected = scored.filter(F.array_max("evidence") >= config.least_evidence)
    term_rows = sorted(selected.collect())
    scores = np.array([row.evidence for row in term_rows]).reshape(
        len(term_rows), n_categories, config.folds + 1
    )
    return (
        tuple(row.term for row in term_rows),
        scores.transpose(1, 2, 0) >= config.least_evidence,
    )


def _likelihood_ratio(
    member_freq: str, non_member_freq: str, members: int, non_members: int
) -> str:
    """Build the SQL expression for a term's G statistic.

    The term occurs in `member_freq` of a category's `members` and in `non_member_freq` of its
    `non_members`. The statistic is 0 unless the term is relatively more frequent among the members.
    """
    if not members or not non_members:
        return "0D"
    prior = members / (members + non_members)
    total_freq = f"({member_freq} + {non_member_freq})"
    member_part = f"{member_freq} * ln({member_freq} / ({total_freq} * {prior}D))"
    non_member_part = f"{non_member_freq} * ln(greatest({non_member_freq}, 1) / ({total_freq} * {1 - prior}D))"
    return f"if({member_freq} > {total_freq} * {prior}D, 2 * ({member_part} + {non_member_part}), 0D)"


def _count_terms(texts: pa.Array, terms: pa.Array | None = None) -> _TermCounts:
    """Count the occurrences of `terms` in each text, or of all terms if none are given.

    A word's terms are its lowercase alphanumeric form, the stems of that form, and its punctuation pattern.
    """
    words = split_words(texts)
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(words.spellings, r"[^\pL\pM\pN]+", "")
    )
    punctuation = pc.replace_substring_regex(words.spellings, r"[\pL\pM\pN]+", "_")
    variants = [normalized, punctuation]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(normalized, stem_length, 1 << 30, "-")
        variants.append(
            pc.if_else(
                pc.greater_equal(pc.utf8_length(normalized), stem_length), stems, None
            )
        )
    all_terms = pa.concat_arrays(variants)
    terms = all_terms.drop_null().unique() if terms is None else terms
    term_ids = (
        pc.index_in(all_terms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(variants), len(normalized))[:, words.codes]
    )
    variant_idx, word_idx = np.nonzero(term_ids >= 0)
    pairs = (
        offsets_to_row_indices(words.offsets)[word_idx].astype(np.int64) << 32
        | term_ids[variant_idx, word_idx]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return _TermCounts(
        terms, pairs >> 32, pairs & 0xFFFFFFFF, counts, np.diff(words.offsets)
    )


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term, grouped by fold and labels."""
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["text"], _BATCH_BYTES):
            chunk = batch[row_slice]
            terms, rows, term_ids, _, _ = _count_terms(chunk["text"])
            group_keys = np.column_stack(
                [
                    chunk["fold"],
                    flatten_lists(chunk["labels"])[0].reshape(len(chunk), -1),
                ]
            )
            _, first_rows, group_ids = np.unique(
                group_keys, axis=0, return_index=True, return_inverse=True
            )
            pairs, doc_freqs = np.unique(
                first_rows[group_ids][rows] << 32 | term_ids, return_counts=True
            )
            group_cols = {
                name: chunk[name].take(pairs >> 32) for name in ("fold", "labels")
            }
            term_strings = terms.take(pairs & 0xFFFFFFFF).cast(pa.string())
            yield pa.record_batch(
                {"term": term_strings, **group_cols, "texts": doc_freqs}
            )


def _extract_features(
    batches: Iterator[pa.RecordBatch], terms: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its word count and its counts of the given `terms`."""
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["text"], _BATCH_BYTES):
            _, rows, term_ids, counts, n_words = _count_terms(
                batch["text"][row_slice], pa.array(terms, pa.large_string())
            )
            offsets = np.searchsorted(rows, np.arange(len(n_words) + 1))
            passthrough_cols = {
                name: batch[name][row_slice] for name in ("text_hash", "fold", "labels")
            }
            feature_cols = {
                "n_words": n_words,
                "terms": to_list_array(term_ids, offsets),
                "counts": to_list_array(counts, offsets),
            }
            yield pa.record_batch(passthrough_cols | feature_cols)
