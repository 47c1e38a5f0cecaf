SELECT *, (SELECT count(*) FROM information_schema.columns WHERE table_name = sizes.table_name)::INTEGER AS column_count
FROM (
    SELECT 'bronze' AS layer, 'cve_details' AS table_name, count(*) AS row_count FROM cve_details
    UNION ALL SELECT 'silver', 'cve_cleaned', count(*) FROM cve_cleaned
    UNION ALL SELECT 'gold', 'dim_cve', count(*) FROM dim_cve
    UNION ALL SELECT 'gold', 'dim_cvss_source', count(*) FROM dim_cvss_source
    UNION ALL SELECT 'gold', 'dim_vendor', count(*) FROM dim_vendor
    UNION ALL SELECT 'gold', 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'gold', 'cvss_facts', count(*) FROM cvss_facts
    UNION ALL SELECT 'gold', 'bridge_cve_products', count(*) FROM bridge_cve_products) sizes
