SELECT bridge_id, cve_id, title AS cve_title, category AS cve_category, predicted_category, published_date, cve_year,
    remotely_exploit, product_id, product_name,
    (SELECT count(*) FROM links WHERE product_id = link.product_id) AS product_total_cves, vendor_id, vendor_name,
    (SELECT count(*) FROM dim_products WHERE vendor_id = link.vendor_id) AS vendor_total_products,
    (SELECT count(*) FROM links WHERE vendor_id = link.vendor_id) AS vendor_total_cves,
    best_score AS cvss_score, best_severity AS cvss_severity, linked_at AS relationship_created
FROM links link JOIN scored USING (cve_id)
