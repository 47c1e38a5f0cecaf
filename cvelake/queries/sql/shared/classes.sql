-- The size, prior and smoothing terms of each class.
SELECT corpus, class, count(*) AS class_rows, min(place) AS first_place,
    ln(count(*) / sum(count(*)) OVER (PARTITION BY corpus)) AS log_prior,
    (SELECT coalesce(sum(token_count), 0)::BIGINT FROM class_token_counts counts
        WHERE counts.corpus = example.corpus AND counts.class = example.class) AS class_tokens,
    (SELECT greatest(count(DISTINCT token), 1) FROM class_token_counts counts
        WHERE counts.corpus = example.corpus) AS vocabulary_size
FROM training_rows example
GROUP BY corpus, class
