-- The best class of each corpus for every title with tokens, from scoring all classes.
SELECT corpus, title, class,
    log_prior + sum(ln((coalesce(token_count, 0) + 1) / (class_tokens + vocabulary_size))) AS log_score
FROM (SELECT *, unnest(['records', 'silver']) AS corpus FROM tokens_of_titles)
JOIN classes USING (corpus)
LEFT JOIN class_token_counts USING (corpus, class, token)
GROUP BY corpus, title, class, log_prior, first_place
QUALIFY row_number() OVER (PARTITION BY corpus, title ORDER BY round(log_score, 9) DESC, first_place) = 1
