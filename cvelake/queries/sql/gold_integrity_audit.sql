SELECT 'fact_without_cve' AS rule_name, count(*) AS checked_rows,
    count(*) FILTER ((cve_id IN (SELECT cve_id FROM dim_cve)) IS NOT TRUE) AS failing_rows FROM cvss_facts
UNION ALL SELECT 'fact_without_source', count(*),
    count(*) FILTER ((source_id IN (SELECT source_id FROM dim_cvss_source)) IS NOT TRUE) FROM cvss_facts
UNION ALL SELECT 'score_range', count(*), count(*) FILTER (cvss_score NOT BETWEEN 0 AND 10) FROM cvss_facts
UNION ALL SELECT 'unknown_version', count(*),
    count(*) FILTER ((cvss_version IN ('CVSS 2.0', 'CVSS 3.0', 'CVSS 3.1', 'CVSS 4.0')) IS NOT TRUE) FROM cvss_facts
UNION ALL SELECT 'repeated_fact', count(*),
    count(*) - count(DISTINCT (cve_id, source_id, cvss_version, cvss_vector)) FROM cvss_facts
UNION ALL SELECT 'link_without_cve', count(*),
    count(*) FILTER ((cve_id IN (SELECT cve_id FROM dim_cve)) IS NOT TRUE) FROM bridge_cve_products
UNION ALL SELECT 'link_without_product', count(*),
    count(*) FILTER ((product_id IN (SELECT product_id FROM dim_products)) IS NOT TRUE) FROM bridge_cve_products
UNION ALL SELECT 'product_without_vendor', count(*),
    count(*) FILTER ((vendor_id IN (SELECT vendor_id FROM dim_vendor)) IS NOT TRUE) FROM dim_products
UNION ALL SELECT 'unused_product', count(*),
    count(*) FILTER ((product_id IN (SELECT product_id FROM bridge_cve_products)) IS NOT TRUE) FROM dim_products
UNION ALL SELECT 'cve_without_fact', count(*),
    count(*) FILTER ((cve_id IN (SELECT cve_id FROM cvss_facts)) IS NOT TRUE) FROM dim_cve
UNION ALL SELECT 'cve_without_product', count(*),
    count(*) FILTER ((cve_id IN (SELECT cve_id FROM bridge_cve_products)) IS NOT TRUE) FROM dim_cve
