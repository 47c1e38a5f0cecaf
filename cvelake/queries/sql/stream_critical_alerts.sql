SELECT cve_id, vendor_id, vendor_name, fact_id, cvss_score, published_date,
    count(DISTINCT product_id) AS affected_products
FROM (
    SELECT * FROM cvss_facts WHERE cvss_severity = 'CRITICAL'
    QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY fact_id) = 1)
JOIN dim_cve USING (cve_id) JOIN links USING (cve_id)
WHERE published_date >= DATE '2025-09-17'
GROUP BY ALL
