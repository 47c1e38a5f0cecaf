SELECT cve_id, title, published_date, category, predicted_category, source_identifier
FROM cve_cleaned LEFT JOIN json_texts ON json_text = cvss_scores
WHERE is_filled IS NOT TRUE
