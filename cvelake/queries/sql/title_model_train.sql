SELECT class AS category, token, coalesce(counts.token_count, 0) AS token_count, class_rows, class_tokens,
    vocabulary_size, log_prior, ln((counts.token_count + 1) / (class_tokens + vocabulary_size)) AS log_likelihood
FROM classes LEFT JOIN class_token_counts counts USING (corpus, class)
WHERE corpus = 'records'
