WITH changed AS (
    SELECT cve_id, coalesce(silver.published_date, TIMESTAMP '2025-10-17') AS published_date
    FROM cve_cleaned silver LEFT JOIN dim_cve gold USING (cve_id)
    WHERE gold.cve_id IS NULL OR silver.last_modified > gold.last_modified),
revised_cves AS (
    SELECT * FROM changed UNION ALL SELECT cve_id, published_date FROM dim_cve ANTI JOIN changed USING (cve_id)),
revised_facts AS (
    SELECT cve_id, cvss_version, cvss_score, cvss_severity FROM counted_facts ANTI JOIN changed USING (cve_id)
    UNION ALL
    SELECT cve_id, cvss_version, cvss_score, cvss_severity FROM silver_scores SEMI JOIN changed USING (cve_id)
    WHERE family = 'v4' OR source_name = 'analyst@registry.example'),
revised_bridge AS (
    SELECT bridge.cve_id, vendor_id::VARCHAR AS vendor, link.product_id::VARCHAR AS product
    FROM bridge_cve_products bridge ANTI JOIN changed USING (cve_id) LEFT JOIN links link USING (bridge_id)
    UNION ALL
    SELECT DISTINCT cve_id, coalesce(vendor_id::VARCHAR, stored_vendor_id::VARCHAR, 'new:' || vendor_key),
        coalesce(stored_product_id::VARCHAR, vendor_key || chr(160) || product_key)
    FROM silver_products SEMI JOIN changed USING (cve_id) JOIN product_matches USING (vendor_key, product_key)
    LEFT JOIN dim_products ON product_id = stored_product_id),
revised_scored AS (
    SELECT cve.*, v3.cvss_score AS v3_score, v3.cvss_severity AS v3_severity,
        coalesce(v4.cvss_score, v3.cvss_score, v2.cvss_score) AS score,
        coalesce(v4.cvss_severity, v3.cvss_severity, v2.cvss_severity) AS severity
    FROM revised_cves cve
    LEFT JOIN revised_facts v2 ON v2.cve_id = cve.cve_id AND v2.cvss_version = 'CVSS 2.0'
    LEFT JOIN revised_facts v3 ON v3.cve_id = cve.cve_id AND v3.cvss_version IN ('CVSS 3.0', 'CVSS 3.1')
    LEFT JOIN revised_facts v4 ON v4.cve_id = cve.cve_id AND v4.cvss_version = 'CVSS 4.0'),
grouped_rows(view_name, group_key, cve_id, severity, score, product, published_date) AS (
    SELECT 'bi_cves_by_year', year(published_date)::VARCHAR, cve_id, v3_severity, v3_score, NULL, published_date
    FROM revised_scored
    UNION ALL
    SELECT 'bi_monthly_trends', strftime(published_date, '%Y-%m'), cve_id, severity, score, product, NULL
    FROM revised_scored LEFT JOIN revised_bridge USING (cve_id) WHERE published_date >= DATE '2010-01-01'
    UNION ALL
    SELECT 'bi_vendor_risk', vendor, cve_id, severity, score, product, published_date
    FROM revised_scored JOIN revised_bridge USING (cve_id) WHERE vendor IS NOT NULL),
earlier(view_name, group_key, cves) AS (
    SELECT 'bi_cves_by_year', year(published_date)::VARCHAR, count(*) FROM dim_cve GROUP BY ALL
    UNION ALL SELECT 'bi_monthly_trends', strftime(published_date, '%Y-%m'), count(*) FROM dim_cve GROUP BY ALL
    UNION ALL SELECT 'bi_vendor_risk', vendor_id::VARCHAR, count(DISTINCT cve_id) FROM links GROUP BY ALL)
SELECT view_name, group_key, coalesce(cves, 0) AS cve_count_before, count(DISTINCT cve_id) AS cve_count,
    count(*) FILTER (severity = 'CRITICAL') AS critical_count, count(*) FILTER (severity = 'HIGH') AS high_count,
    avg(score) AS avg_cvss_score, if(view_name = 'bi_cves_by_year', NULL, count(DISTINCT product)) AS product_count,
    max(published_date) AS last_cve_date
FROM grouped_rows LEFT JOIN earlier USING (view_name, group_key)
GROUP BY view_name, group_key, cves
