SELECT cve_id IN (SELECT cve_id FROM cve_id_list WHERE cve_id IS NOT NULL) AS in_list,
    cve_id IN (SELECT cve_id FROM cve_details) AS in_bronze, cve_id IN (SELECT cve_id FROM cve_cleaned) AS in_silver,
    cve_id IN (SELECT cve_id FROM dim_cve) AS in_gold, count(*) AS cve_count, min(cve_id) AS first_cve_id
FROM (
    SELECT cve_id FROM cve_id_list WHERE cve_id IS NOT NULL UNION SELECT cve_id FROM cve_details
    UNION SELECT cve_id FROM cve_cleaned UNION SELECT cve_id FROM dim_cve)
GROUP BY 1, 2, 3, 4
