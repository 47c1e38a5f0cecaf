SELECT row_number() OVER (ORDER BY source_name) AS source_id, source_name FROM silver_scores GROUP BY source_name
