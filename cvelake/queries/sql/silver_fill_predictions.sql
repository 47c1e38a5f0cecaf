SELECT cve_id, category, coalesce(silver.predicted_category, class, 'Unknown') AS predicted_category,
    silver.predicted_category IS NULL AS was_filled
FROM (SELECT *, 'silver' AS corpus FROM cve_cleaned) silver LEFT JOIN title_predictions USING (corpus, title)
