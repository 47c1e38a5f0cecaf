SELECT table_name, rule_name, checked_rows, failing_rows
FROM (
    SELECT 'dim_cve' AS table_name, count(*) AS checked_rows,
        count(cve_id) - count(DISTINCT cve_id) AS repeated_cve_id,
        count(*) - count(COLUMNS('^(cve_id|title|published_date|last_modified|loaded_at)$')) AS "null_\1",
        count(*) FILTER (len(cve_id) > 20) AS long_cve_id, count(*) FILTER (len(category) > 50) AS long_category,
        count(*) FILTER (len(predicted_category) > 50) AS long_predicted_category
    FROM dim_cve
    UNION ALL BY NAME
    SELECT 'dim_cvss_source' AS table_name, count(*) AS checked_rows,
        count(COLUMNS('^(source_.*)')) - count(DISTINCT COLUMNS('^(source_.*)')) AS "repeated_\1",
        count(*) - count(COLUMNS('^(source_.*)')) AS "null_\1",
        count(*) FILTER (len(source_name) > 100) AS long_source_name
    FROM dim_cvss_source
    UNION ALL BY NAME
    SELECT 'dim_vendor' AS table_name, count(*) AS checked_rows,
        count(COLUMNS('^(vendor_.*)')) - count(DISTINCT COLUMNS('^(vendor_.*)')) AS "repeated_\1",
        count(*) - count(COLUMNS('^(vendor_.*)')) AS "null_\1",
        count(*) FILTER (len(vendor_name) > 255) AS long_vendor_name
    FROM dim_vendor
    UNION ALL BY NAME
    SELECT 'dim_products' AS table_name, count(*) AS checked_rows,
        count(product_id) - count(DISTINCT product_id) AS repeated_product_id,
        count(vendor_id || '/' || product_name) - count(DISTINCT vendor_id || '/' || product_name)
            AS repeated_vendor_id_product_name,
        count(*) - count(COLUMNS('^(product_.*|vendor_id)')) AS "null_\1",
        count(*) FILTER (len(product_name) > 255) AS long_product_name
    FROM dim_products
    UNION ALL BY NAME
    SELECT 'cvss_facts' AS table_name, count(*) AS checked_rows,
        count(fact_id) - count(DISTINCT fact_id) AS repeated_fact_id,
        count(*) - count(COLUMNS('^(.*_id|cvss_vector)$')) AS "null_\1",
        count(*) FILTER (len(cvss_severity) > 10) AS long_cvss_severity
    FROM cvss_facts
    UNION ALL BY NAME
    SELECT 'bridge_cve_products' AS table_name, count(*) AS checked_rows,
        count(bridge_id) - count(DISTINCT bridge_id) AS repeated_bridge_id,
        count(cve_id || '/' || product_id) - count(DISTINCT cve_id || '/' || product_id)
            AS repeated_cve_id_product_id,
        count(*) - count(COLUMNS('^(.*_id)$')) AS "null_\1"
    FROM bridge_cve_products)
UNPIVOT (failing_rows FOR rule_name IN (COLUMNS(* EXCLUDE (table_name, checked_rows))))
