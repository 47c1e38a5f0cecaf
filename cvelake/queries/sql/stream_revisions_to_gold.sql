WITH winners AS (
    SELECT id AS cve_id, record_id, nullif(nullif(trim(title, :white_space), 'nan'), 'None') AS title,
        published.parsed_at AS published_date, modified.parsed_at AS last_modified, affected_products, cvss_scores
    FROM identified_records record
    JOIN parsed_dates published ON published.date_text = record.published_date
    JOIN parsed_dates modified ON modified.date_text = record.last_modified
    JOIN json_texts ON json_text = cvss_scores
    WHERE id IS NOT NULL AND published.parsed_at IS NOT NULL AND modified.parsed_at IS NOT NULL AND NOT is_empty
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified.parsed_at DESC, record_id) = 1),
changed AS (
    SELECT fresh.*, kept.predicted_category, if(kept.cve_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM winners fresh LEFT JOIN cve_cleaned kept ON kept.cve_id = fresh.cve_id
    WHERE kept.last_modified IS NULL OR fresh.last_modified > kept.last_modified)
SELECT cve_id, merge_action, record_id, title, predicted_category, last_modified,
    coalesce(title, 'Unknown') AS gold_title,
    coalesce(last_modified, published_date, TIMESTAMP '2025-10-17') AS gold_modified,
    (SELECT count(*) FROM valid_score_entries WHERE json_text = cvss_scores) AS fact_count,
    (SELECT count(DISTINCT (vendor_key, product_key)) FROM valid_product_entries WHERE json_text = affected_products)
        AS bridge_count,
    (SELECT max(cvss_score) FROM valid_score_entries WHERE json_text = cvss_scores) AS max_cvss_score
FROM (
    SELECT * FROM changed
    UNION ALL BY NAME SELECT *, 'unchanged' AS merge_action FROM cve_cleaned ANTI JOIN changed USING (cve_id))
