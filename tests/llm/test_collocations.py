import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cvelake.llm import collocations, queries, stripes
from cvelake.llm.collocations import MiningConfig, score_phrases, get_top_collocations
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    read_snapshot_rows,
    with_clashing_columns,
)


def brute_force_collocations(rows, top_k, config=MiningConfig()):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^\x20\x09]+", segment)
            for size in range(1, config.most_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[start:] for start in range(size)))
                )
    for lang, ngram_counts in counts_by_lang.items():
        total_words = sum(
            count for words, count in ngram_counts.items() if len(words) == 1
        )
        candidates = {
            words: count
            for words, count in ngram_counts.items()
            if len(words) > 1 and count >= config.least_count
        }
        fragments = {
            ngram[start:end]
            for ngram, count in candidates.items()
            for start in range(len(ngram))
            for end in range(start + 2, len(ngram) + (start > 0))
            if 100 * count >= config.fragment_percent * ngram_counts[ngram[start:end]]
        }
        scored_phrases = []
        for words in candidates.keys() - fragments:
            count, splits = ngram_counts[words], [
                (pos, ngram_counts[words[:pos]], ngram_counts[words[pos:]])
                for pos in range(1, len(words))
            ]
            score, _, left_count, right_count = min(
                (10**6 * count * count // (head * tail), pos, head, tail)
                for pos, head, tail in splits
            )
            scored_phrases.append(
                (" ".join(words), count, left_count, right_count, total_words, score)
            )
        scored_phrases.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored_phrases[:top_k], 1)
        )


def create_corpus_df(spark, rows):
    df = spark.createDataFrame(rows, "lang string, text string")
    return with_clashing_columns(df).selectExpr(
        "*", "1 AS prefix", "2 AS phrase", "3 AS a", "4 AS next"
    )


def generate_skewed_corpus():
    """Generate texts from a small vocabulary, a third of which is one bigram, covering all separators and edge cases."""
    rng = random.Random(1)
    words = ["of the"] * 8 + [
        "New York",
        "new york city",
        "É",
        "é",
        "a\0b",
        "\U0001f642",
        "￮",
        "x y",
        *"abcdef",
    ]
    separators = [" "] * 20 + [
        "  ",
        "\t",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\v",
        "\f",
        "\r\n",
    ]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(size % 90))
        for size in range(300)
    ]
    return [
        (rng.choice(["en", "en", "de", "und", "", None]), text)
        for text in [*texts, *texts[:9], *EDGE_CASE_TEXTS]
    ]


@pytest.mark.parametrize(
    "per_language, mining",
    [(2000, MiningConfig()), (40, MiningConfig(4, 3, 30)), (500, MiningConfig(2, 1))],
)
def test_collocations_match_brute_force(spark, per_language, mining):
    result_df = get_top_collocations(
        create_corpus_df(spark, generate_skewed_corpus()), per_language, mining
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_collocations(generate_skewed_corpus(), per_language, mining)
    )


def test_saturated_prefix_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MOST_FILTER_CELLS", 1)
    assert to_multiset(
        get_top_collocations(
            create_corpus_df(spark, generate_skewed_corpus()), 2000
        ).collect()
    ) == to_multiset(brute_force_collocations(generate_skewed_corpus(), 2000))


def test_bucket_can_be_merged_incrementally(spark, monkeypatch):
    monkeypatch.setattr(stripes, "_MERGE_BYTES", 1)
    broadcast_filter = spark.sparkContext.broadcast(
        stripes.PrefixFilter(buckets=1, size=1)
    )
    batches = (
        pa.record_batch(dict(lang=["en"], text=[text]))
        for text in ["a b a c", "A b. b", "", "c a b"]
    )
    (merged,) = stripes.merge_stripes(
        2, stripes.make_stripes(broadcast_filter, batches)
    )
    actual = {
        row["prefix"].split()[1]: (row["total"], dict(row["next"]))
        for row in merged.to_pylist()
    }
    assert actual == dict(a=(4, dict(b=3)), b=(4, {}), c=(2, {}))


def test_snapshot_collocations_match_brute_force(spark, medium_snapshot):
    expected = brute_force_collocations(
        read_snapshot_rows(medium_snapshot, "documents", "lang", "text"), 2000
    )
    assert to_multiset(
        queries.collocations(spark, medium_snapshot).collect()
    ) == to_multiset(expected)


def test_hot_stripe_is_split_across_partitions_and_rare_stripes_are_pruned(spark):
    rows = [("en", f"the w{i % 50}. rare{i} the") for i in range(1000)]
    merged = collocations._merged_stripes(
        create_corpus_df(spark, rows), MiningConfig(most_words=2)
    ).collect()
    hot_key_rows = [row for row in merged if row.prefix == "the"]
    assert len(hot_key_rows) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(row.total for row in hot_key_rows) == 2000
    assert to_multiset(
        entry for row in hot_key_rows for entry in row.next.items()
    ) == to_multiset((f"w{i}", 20) for i in range(50))
    assert sum(row.prefix.startswith("rare") for row in merged) < 50


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    count = 3 * 10**13
    left_count = 3 * 10**13 + 1
    right_count = 6 * 10**13
    rows = [
        ("en", "", left_count + right_count, {"x": left_count, "y": right_count}),
        ("en", "x", left_count, {"y": count}),
        ("en", "y", right_count, {}),
    ]
    merged_df = spark.createDataFrame(rows, f"lang string, {stripes.MERGED_SCHEMA}")
    monkeypatch.setattr(collocations, "_merged_stripes", lambda *_: merged_df)
    assert (
        score_phrases(create_corpus_df(spark, [])).first().score
        == 10**6 * count * count // (left_count * right_count)
        == 499_999
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert get_top_collocations(create_corpus_df(spark, rows), 10).collect() == []
