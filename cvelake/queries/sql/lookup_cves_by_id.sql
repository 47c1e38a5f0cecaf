SELECT request_name, cve_id,
    bronze.cve_id IS NOT NULL AS in_bronze, bronze.title AS bronze_title, bronze.last_modified AS bronze_modified,
    silver.cve_id IS NOT NULL AS in_silver, silver.title AS silver_title, silver.last_modified AS silver_modified,
    gold.cve_id IS NOT NULL AS in_gold, gold.title AS gold_title, gold.last_modified AS gold_modified,
    (SELECT count(*) FROM cvss_facts fact WHERE fact.cve_id = request.cve_id) AS fact_count,
    (SELECT count(*) FROM bridge_cve_products link WHERE link.cve_id = request.cve_id) AS bridge_count,
    (SELECT max(cvss_score) FROM cvss_facts fact WHERE fact.cve_id = request.cve_id) AS max_cvss_score
FROM (
    SELECT 'listed' AS request_name, cve_id FROM cve_id_list WHERE cve_id IS NOT NULL
    UNION SELECT 'last_day', cve_id FROM cve_cleaned WHERE published_date >= TIMESTAMP '2025-10-16') request
LEFT JOIN cve_details bronze USING (cve_id)
LEFT JOIN cve_cleaned silver USING (cve_id)
LEFT JOIN dim_cve gold USING (cve_id)
