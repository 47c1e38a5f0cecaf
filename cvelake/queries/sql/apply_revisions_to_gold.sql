WITH actions AS (
    SELECT cve_id, silver, gold,
        CASE WHEN gold.cve_id IS NULL THEN 'inserted' WHEN silver.last_modified > gold.last_modified THEN 'updated'
            ELSE 'unchanged' END AS merge_action
    FROM cve_cleaned silver FULL JOIN dim_cve gold USING (cve_id))
SELECT cve_id, merge_action, gold.title, gold.last_modified,
    (SELECT count(*) FROM cvss_facts fact WHERE fact.cve_id = actions.cve_id) AS fact_count,
    (SELECT count(*) FROM bridge_cve_products link WHERE link.cve_id = actions.cve_id) AS bridge_count,
    (SELECT max(cvss_score) FROM cvss_facts fact WHERE fact.cve_id = actions.cve_id) AS max_cvss_score
FROM actions WHERE merge_action = 'unchanged'
UNION ALL
SELECT cve_id, merge_action, coalesce(silver.title, 'Unknown'),
    coalesce(silver.last_modified, silver.published_date, TIMESTAMP '2025-10-17'),
    (SELECT count(*) FROM silver_scores entry WHERE entry.cve_id = actions.cve_id),
    (SELECT count(DISTINCT (vendor_key, product_key)) FROM silver_products entry WHERE entry.cve_id = actions.cve_id),
    (SELECT max(cvss_score) FROM silver_scores entry WHERE entry.cve_id = actions.cve_id)
FROM actions WHERE merge_action != 'unchanged'
