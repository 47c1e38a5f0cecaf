-- How often each token occurs in each class.
SELECT corpus, class, token, count(*) AS token_count FROM training_rows JOIN tokens_of_titles USING (title) GROUP BY ALL
