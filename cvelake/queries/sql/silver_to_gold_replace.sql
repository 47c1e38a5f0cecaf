SELECT 'dim_cve' AS table_name, count(*) AS row_count, count(DISTINCT cve_id) AS cve_count FROM cve_cleaned
UNION ALL SELECT 'dim_cvss_source', count(DISTINCT source_name), NULL FROM silver_scores
UNION ALL SELECT 'dim_vendor', count(DISTINCT vendor_key), NULL FROM silver_products
UNION ALL SELECT 'dim_products', count(DISTINCT (vendor_key, product_key)), NULL FROM silver_products
UNION ALL SELECT 'cvss_v2', count(*), count(DISTINCT cve_id) FROM silver_scores WHERE family = 'v2'
UNION ALL SELECT 'cvss_v3', count(*), count(DISTINCT cve_id) FROM silver_scores WHERE family = 'v3'
UNION ALL SELECT 'cvss_v4', count(*), count(DISTINCT cve_id) FROM silver_scores WHERE family = 'v4'
UNION ALL SELECT 'bridge_cve_products', count(DISTINCT (cve_id, vendor_key, product_key)), count(DISTINCT cve_id)
    FROM silver_products
