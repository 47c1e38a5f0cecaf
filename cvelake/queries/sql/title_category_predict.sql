SELECT record_id, coalesce(class, 'Unknown') AS predicted_category, log_score
FROM (SELECT DISTINCT record_id, title, 'records' AS corpus FROM scraped_records)
LEFT JOIN title_predictions USING (corpus, title)
