SELECT *, rows_before + inserted AS rows_after
FROM (
    SELECT 'dim_cve' AS table_name, (SELECT count(*) FROM dim_cve) AS rows_before, count(*) AS inserted
    FROM (SELECT cve_id FROM cve_cleaned EXCEPT SELECT cve_id FROM dim_cve)
    UNION ALL SELECT 'dim_cvss_source', (SELECT count(*) FROM dim_cvss_source), count(*)
    FROM (SELECT source_name FROM silver_scores EXCEPT SELECT source_name FROM dim_cvss_source)
    UNION ALL SELECT 'dim_vendor', (SELECT count(*) FROM dim_vendor), count(*)
    FROM (SELECT vendor_key FROM silver_products EXCEPT SELECT vendor_key FROM stored_vendors)
    UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products), count(*)
    FROM (SELECT vendor_key, product_key FROM silver_products
    EXCEPT SELECT vendor_key, product_key FROM stored_products)
    UNION ALL SELECT 'cvss_v2', (SELECT count(*) FROM cvss_facts WHERE cvss_version = 'CVSS 2.0'), count(*)
    FROM new_scores WHERE family = 'v2'
    UNION ALL SELECT 'cvss_v3', (SELECT count(*) FROM cvss_facts WHERE cvss_version IN ('CVSS 3.0', 'CVSS 3.1')),
        count(*)
    FROM new_scores WHERE family = 'v3'
    UNION ALL SELECT 'cvss_v4', (SELECT count(*) FROM cvss_facts WHERE cvss_version = 'CVSS 4.0'), count(*)
    FROM new_scores WHERE family = 'v4'
    UNION ALL SELECT 'bridge_cve_products', (SELECT count(*) FROM bridge_cve_products), count(*)
    FROM (
        SELECT cve_id, vendor_key, product_key FROM silver_products
        EXCEPT SELECT cve_id, vendor_key, product_key FROM bridge_cve_products JOIN stored_products USING (product_id)))
