SELECT cve_id, published_date, cvss_score, vendor_name, product_name
FROM links JOIN dim_cve USING (cve_id) JOIN cvss_facts USING (cve_id)
WHERE vendor_name ILIKE '%brindlewex%' AND cvss_version = 'CVSS 3.1'
