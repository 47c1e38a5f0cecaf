import base64
import math
import random
import re
from collections import Counter
from pydoc_data.topics import topics

import numpy as np
import zstandard

from cvelake.llm import queries
from cvelake.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_compression_bands,
)
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_snapshot_rows,
)


def compute_base_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    metrics = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return (
        doc_id,
        len(words),
        *metrics,
        len(words) < 10 or 100 * num_repeated_words > 20 * len(words),
    )


def generate_base64_noise(num_bytes):
    return base64.encodebytes(random.Random(num_bytes).randbytes(num_bytes)).decode()


def pad_with_pipes(text):
    # Deliberately corrupt the text to create a synthetic low-quality sample.
    return text.replace(" ", " | ")


def test_base_metrics_for_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (60, "a b\n \n \na b\na b \nc\x0bd\x0ce\x1cf a b a b a b a"),
        (61, "a b a b a"),
    ]
    assessed = assess_quality(documents(spark, rows)).collect()
    assert to_multiset(row[:7] for row in assessed) == to_multiset(
        compute_base_metrics(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in assessed)


def test_snapshot_metrics_match_reference_and_clean_documents_are_kept(
    spark, medium_snapshot
):
    assessed = queries.quality_verdicts(spark, medium_snapshot).collect()
    rows = read_snapshot_rows(medium_snapshot, "documents", "doc_id", "text")
    assert to_multiset(row[:7] for row in assessed) == to_multiset(
        compute_base_metrics(*row) for row in rows
    )
    quality_labels = dict(
        read_snapshot_rows(medium_snapshot, "labels", "doc_id", "quality")
    )
    kept_flags = [
        row.kept
        for row in assessed
        if quality_labels.get(row.doc_id) and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags)


def test_low_quality_snapshot_documents_are_rejected_and_long_ones_mostly_by_compression(
    spark, medium_snapshot
):
    quality_labels = dict(
        read_snapshot_rows(medium_snapshot, "labels", "doc_id", "quality")
    )
    assessed = queries.quality_verdicts(spark, medium_snapshot).collect()
    low_quality_rows = [
        row
        for row in assessed
        if quality_labels.get(row.doc_id) == 0 and not row.base_failed
    ]
    rejected_by_compression = [
        row.rejection in ("repetitive", "odd_chunks")
        for row in low_quality_rows
        if row.n_bytes >= 2048
    ]
    assert sum(rejected_by_compression) >= 0.75 * len(rejected_by_compression) > 0
    assert not any(row.kept and not row.symbol_laden for row in low_quality_rows)


def test_keeps_prose_and_drops_padded_copy_at_every_length(spark):
    lengths = [15, 40, 75, 150, 300, 600, 1200, 2400, 9000, 40_000, 150_000]
    clean = {num_words: generate_text(num_words, num_words) for num_words in lengths}
    docs_df = documents(
        spark,
        [
            *clean.items(),
            *((-num_words, pad_with_pipes(text)) for num_words, text in clean.items()),
        ],
    )
    training_rows = [
        (seed, generate_text(-seed * num_words, num_words))
        for num_words in lengths
        for seed in range(2, 12)
    ]
    rules = fit_compression_bands(documents(spark, training_rows), least_texts=10)
    assert (
        sorted(row.doc_id for row in drop_low_quality(docs_df, rules).collect())
        == lengths
    )
    assert {
        row.rejection
        for row in assess_quality(docs_df, rules).filter("doc_id <= -300").collect()
    } == {"repetitive"}


def test_allows_up_to_one_symbol_per_four_words(spark):
    docs_df = documents(
        spark,
        [(count, generate_text(1, 20).replace(" ", "% ", count)) for count in (5, 6)],
    )
    verdicts = (
        assess_quality(docs_df).select("n_symbols", "kept", "symbol_laden").collect()
    )
    assert sorted(verdicts) == [(5, True, False), (6, True, True)]
    assert [row.doc_id for row in drop_low_quality(docs_df).collect()] == [5]


def test_compression_ratios_chunk_counts_and_verdicts_match_reference(
    spark, medium_snapshot
):
    rules = fit_compression_bands(
        queries.read_table(spark, medium_snapshot, "documents")
    )
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress

    def compare_to_band(data):
        sizes, *bounds = zip(*rules.bands)
        lower_bound, upper_bound = (
            np.interp(math.log(len(data)), np.log(sizes), bound) for bound in bounds
        )
        return int(len(compress(data)) / len(data) > upper_bound) - int(
            len(compress(data)) / len(data) < lower_bound
        )

    expected = []
    for doc_id, text in read_snapshot_rows(
        medium_snapshot, "documents", "doc_id", "text"
    ):
        data = text.encode()
        outlier_signs = [
            compare_to_band(data[: start + 1024][-1024:])
            for start in range(0, len(data), 1024)
            if len(data) >= 1024
        ]
        is_kept = not (
            compute_base_metrics(doc_id, text)[-1]
            or compare_to_band(data)
            or 10 * sum(map(abs, outlier_signs)) > 4 * len(outlier_signs)
        )
        expected.append(
            (
                doc_id,
                is_kept,
                len(compress(data)) / len(data),
                len(outlier_signs),
                outlier_signs.count(-1),
                outlier_signs.count(1),
            )
        )
    actual = queries.quality_verdicts(spark, medium_snapshot).collect()
    assert to_multiset(
        (row.doc_id, row.kept, *row[-5:-1]) for row in actual
    ) == to_multiset(expected)


def test_default_bands_keep_real_english_text(spark):
    assessed = (
        assess_quality(documents(spark, enumerate(topics.values())))
        .filter("NOT base_failed")
        .collect()
    )
    assert sum(row.kept for row in assessed) >= 0.95 * len(assessed) > 50


def test_many_near_duplicates_do_not_narrow_the_band_for_their_length(spark):
    distinct_rows = [(i, generate_text(i, 100 + i)) for i in range(900)]
    near_duplicates = [
        (1000 + i, f"{generate_text(1, 400).replace(' ', ' the ', 150)} {i}")
        for i in range(2000)
    ]
    rules = fit_compression_bands(documents(spark, distinct_rows + near_duplicates))
    assert drop_low_quality(
        documents(spark, distinct_rows), rules
    ).count() >= 0.99 * len(distinct_rows)


def test_each_rule_reports_its_rejection_reason(spark):
    access_log = "\n".join(
        f"GET /shop/catalogue/item?colour=green&page={page} HTTP/1.1"
        for page in range(80)
    )
    cases = [
        (None, generate_text(1, 15)),
        (None, generate_text(2, 400)),
        (None, generate_text(3, 3000) + generate_base64_noise(900)),
        ("too_short", generate_text(4, 9)),
        ("repeated_words", generate_text(5, 40) * 3),
        ("repetitive", access_log),
        ("incompressible", generate_base64_noise(5000)),
        ("odd_chunks", access_log + generate_base64_noise(4500)),
    ]
    docs_df = documents(spark, enumerate(text for _, text in cases))
    assert [
        row.rejection for row in assess_quality(docs_df).orderBy("doc_id").collect()
    ] == [reason for reason, _ in cases]
    assert to_multiset(drop_low_quality(docs_df).collect()) == to_multiset(
        (doc_id, cases[doc_id][1], *CLASHING_COLUMNS) for doc_id in range(3)
    )


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).collect() == []
    assert (
        fit_compression_bands(documents(spark, []))
        == fit_compression_bands(documents(spark, EDGE_CASE_ROWS))
        == QualityRules()
    )
