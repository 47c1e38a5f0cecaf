SELECT row_number() OVER (ORDER BY parsed_at DESC, cve_id) AS feed_rank, cve_id, title, parsed_at AS published_date,
    max(exact_score) AS max_score
FROM cve_details bronze
JOIN parsed_dates ON date_text = bronze.published_date
JOIN json_entries ON json_text = cvss_scores
JOIN score_numbers ON score_text = (entry ->> 'score')
WHERE parsed_at::DATE = DATE '2025-10-16'
GROUP BY cve_id, title, parsed_at
HAVING max_score BETWEEN 3 AND 10
