SELECT record_id, token, count(*)::INTEGER AS occurrences
FROM (SELECT DISTINCT record_id, title FROM scraped_records) JOIN tokens_of_titles USING (title)
GROUP BY ALL
