WITH inserted AS (SELECT * FROM assessed_records WHERE cve_id NOT IN (SELECT cve_id FROM cve_details)),
silver AS (
    SELECT cve_id, affected_products, cvss_scores FROM cleaned_bronze
    UNION ALL SELECT cve_id, affected_products, cvss_scores FROM inserted
    WHERE published_at IS NOT NULL AND modified_at IS NOT NULL AND is_rated),
scores AS (SELECT * FROM silver JOIN valid_score_entries ON json_text = cvss_scores),
products AS (SELECT * FROM silver JOIN valid_product_entries ON json_text = affected_products)
SELECT 'bronze' AS layer, 'cve_details' AS table_name, (SELECT count(*) FROM cve_details) + count(*) AS row_count
FROM inserted
UNION ALL SELECT 'silver', 'cve_cleaned', count(*) FROM silver
UNION ALL SELECT 'gold', 'dim_cve', count(*) FROM silver
UNION ALL SELECT 'gold', 'dim_cvss_source', count(DISTINCT source_name) FROM scores
UNION ALL SELECT 'gold', 'dim_vendor', count(DISTINCT vendor_key) FROM products
UNION ALL SELECT 'gold', 'dim_products', count(DISTINCT (vendor_key, product_key)) FROM products
UNION ALL SELECT 'gold', 'cvss_v2', count(*) FROM scores WHERE family = 'v2'
UNION ALL SELECT 'gold', 'cvss_v3', count(*) FROM scores WHERE family = 'v3'
UNION ALL SELECT 'gold', 'cvss_v4', count(*) FROM scores WHERE family = 'v4'
UNION ALL SELECT 'gold', 'bridge_cve_products', count(DISTINCT (cve_id, vendor_key, product_key)) FROM products
