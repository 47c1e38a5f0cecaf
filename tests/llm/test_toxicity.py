import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cvelake.llm import queries, toxicity
from cvelake.llm.toxicity import TrainingConfig, drop_toxic, fit_chain, score_toxicity
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_snapshot_rows,
    with_clashing_columns,
)

# Made-up placeholder words used instead of real abusive language.
INSULTS = ["Grumblewick", "snarfle!", "blorpish"]
THREATS = ["zonkify", "kwazzle,"]
CATEGORIES = ["insult", "threat", "toxic"]


def generate_labelled_text(seed):
    rng = random.Random(seed)
    has_insult = rng.random() < 0.15
    has_threat = rng.random() < 0.1
    words = generate_text(seed, rng.choice([20, 100, 400])).split(" ")
    words += rng.choices(INSULTS, k=4 * has_insult) + rng.choices(
        THREATS, k=4 * has_threat
    )
    rng.shuffle(words)
    return (
        " ".join(words),
        int(has_insult),
        int(has_threat),
        int(has_insult or has_threat),
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "doc_id long, insult int, threat int, toxic int"
    )


@pytest.fixture(scope="module")
def chain(spark):
    rows = {doc_id: generate_labelled_text(doc_id) for doc_id in range(1000, 1500)}
    edge_case_labels = [
        (0, 0, 0, 0),
        (1, 0, None, 0),
        (50, 0, 0, None),
        (50, 0, 0, 0),
        (None, 1, 1, 1),
        (99, 1, 1, 1),
    ]
    return fit_chain(
        documents(
            spark,
            [*EDGE_CASE_ROWS, *((doc_id, row[0]) for doc_id, row in rows.items())],
        ),
        create_labels_df(
            spark,
            [*edge_case_labels, *((doc_id, *row[1:]) for doc_id, row in rows.items())],
        ),
        CATEGORIES,
        TrainingConfig(most_rows=450),
    )


def test_predicts_every_category_on_held_out_texts(spark, chain):
    held_out = {doc_id: generate_labelled_text(doc_id) for doc_id in range(2000, 2300)}
    scored_rows = score_toxicity(
        documents(spark, ((doc_id, row[0]) for doc_id, row in held_out.items())), chain
    ).collect()
    for label_index, category in enumerate(CATEGORIES, 1):
        assert (
            np.mean(
                [
                    (row.probabilities[category] >= 0.5)
                    == held_out[row.doc_id][label_index]
                    for row in scored_rows
                ]
            )
            >= 0.99
        )
    assert all(
        row.toxic == (row.score >= 0.5) and row.score == row.probabilities["toxic"]
        for row in scored_rows
    )


def test_later_models_use_earlier_predictions_as_features(chain):
    assert [len(weights) - len(chain.terms) for weights in chain.weights] == [2, 3, 4]
    assert (chain.weights[-1][-2:] > 0.5).all()


def test_chain_trains_on_out_of_fold_predictions(spark, monkeypatch):
    recorded_weights = []
    original_fit = toxicity.fit_logistic

    def recording_fit(features, labels, sample_weights, penalty):
        recorded_weights.append(sample_weights)
        return original_fit(features, labels, sample_weights, penalty)

    monkeypatch.setattr(toxicity, "fit_logistic", recording_fit)
    rows = {doc_id: generate_labelled_text(doc_id) for doc_id in range(60)}
    documents_df = documents(spark, ((doc_id, row[0]) for doc_id, row in rows.items()))
    labels_df = create_labels_df(
        spark, ((doc_id, *row[1:]) for doc_id, row in rows.items())
    )
    fit_chain(
        documents_df, labels_df, CATEGORIES[1:], TrainingConfig(most_rows=40, folds=3)
    )
    first_weights, *fold_weights, last_weights = recorded_weights
    assert (
        first_weights.sum() == last_weights.sum() == 40
        and (np.sum(fold_weights, axis=0) == 2).all()
    )


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, chain):
    toxic_row = (80, " ".join(INSULTS * 2) + " " + generate_text(8, 40))
    filtered_df = drop_toxic(documents(spark, [*EDGE_CASE_ROWS, toxic_row]), chain)
    assert to_multiset(filtered_df.collect()) == to_multiset(
        (*row, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS
    )


def test_chain_fitted_without_labels_flags_no_documents(spark):
    untrained_chain = fit_chain(
        documents(spark, []),
        with_clashing_columns(create_labels_df(spark, [])),
        CATEGORIES[:2],
    )
    assert (
        score_toxicity(documents(spark, EDGE_CASE_ROWS), untrained_chain)
        .filter("toxic")
        .collect()
        == []
    )
    assert score_toxicity(documents(spark, []), untrained_chain).collect() == []


def compute_reference_probabilities(chain, text):
    """Compute the chain's per-category probabilities for one text from its term counts, without Spark."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    term_counts = Counter()
    for word in words:
        normalized = re.sub(r"[\W_]+", "", word).lower()
        stems = [
            f"{normalized[:size]}-"
            for size in toxicity.STEM_LENGTHS
            if len(normalized) >= size
        ]
        term_counts.update([normalized, re.sub(r"[^\W_]+", "_", word), *stems])
    relative_length = (len(words) + 10) / 300
    features = [
        *(
            math.log1p(term_counts[term]) / relative_length**0.25
            for term in chain.terms
        ),
        1,
        math.log(relative_length),
    ]
    for weights in chain.weights:
        features.append(1 / (1 + math.exp(-np.dot(weights, features))))
    return dict(
        zip(chain.categories, np.array(features[-len(chain.weights) :]) * bool(words))
    )


def test_probabilities_match_reference_on_snapshot(spark, medium_snapshot):
    fitted_chain = queries.fit_toxicity_chain(
        queries.read_table(spark, medium_snapshot, "documents"), medium_snapshot
    )
    actual = dict(
        queries.toxicity_scores(spark, medium_snapshot)
        .select("doc_id", "probabilities")
        .collect()
    )
    rows = read_snapshot_rows(medium_snapshot, "documents", "doc_id", "text")
    assert actual == {
        doc_id: pytest.approx(compute_reference_probabilities(fitted_chain, text))
        for doc_id, text in rows
    }


def test_vocabulary_includes_all_discriminative_terms(spark):
    toxic_text = " ".join(f"{i}x" for i in range(10_000))
    rows = [
        (doc_id, f"{toxic_text * (doc_id < 8)} {generate_text(doc_id, 20)}")
        for doc_id in range(40)
    ]
    labels_df = create_labels_df(
        spark, ((doc_id, 0, 0, int(doc_id < 8)) for doc_id in range(40))
    )
    assert set(toxic_text.split()) <= set(
        fit_chain(documents(spark, rows), labels_df, ["toxic"]).terms
    )


@pytest.mark.parametrize("size, least_recall", [("sf0.01", 0.6), ("sf0.1", 0.9)])
def test_held_out_recall_and_false_positive_rate_on_snapshot(
    spark, data_dir, size, least_recall
):
    snapshot = f"{data_dir}/{size}"
    documents_df = queries.read_table(spark, snapshot, "documents")
    fitted_chain = queries.fit_toxicity_chain(
        documents_df.filter("doc_id % 4 != 0"), snapshot
    )
    predictions = dict(
        score_toxicity(documents_df.filter("doc_id % 4 = 0"), fitted_chain)
        .select("doc_id", "toxic")
        .collect()
    )
    held_out = [
        row
        for row in read_snapshot_rows(snapshot, "labels", "doc_id", "toxic")
        if row[0] in predictions
    ]
    assert (
        np.mean([predictions[doc_id] for doc_id, toxic in held_out if toxic])
        >= least_recall
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, toxic in held_out if not toxic])
        <= 0.03
    )
