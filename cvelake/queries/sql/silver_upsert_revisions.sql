WITH changed AS (
    SELECT fresh.* REPLACE (kept.predicted_category AS predicted_category),
        if(kept.cve_id IS NULL, TIMESTAMP '2025-10-19', kept.created_at) AS created_at,
        TIMESTAMP '2025-10-19' AS updated_at, if(kept.cve_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM cleaned_bronze fresh LEFT JOIN cve_cleaned kept ON kept.cve_id = fresh.cve_id
    WHERE kept.last_modified IS NULL OR fresh.last_modified > kept.last_modified)
SELECT * EXCLUDE (source_identifier, affected_products, cvss_scores, url)
FROM (
    SELECT * FROM changed
    UNION ALL SELECT *, 'unchanged' FROM cve_cleaned WHERE cve_id NOT IN (SELECT cve_id FROM changed))
