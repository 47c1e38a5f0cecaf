SELECT row_number() OVER (ORDER BY min(load_order)) AS product_id,
    dense_rank() OVER (ORDER BY min(vendor_order)) AS vendor_id, vendor_key,
    arg_min(product_name, load_order) AS product_name, count(*) AS total_cves,
    min(published_date) AS first_cve_date, max(published_date) AS last_cve_date
FROM (SELECT *, min(load_order) OVER (PARTITION BY vendor_key) AS vendor_order FROM silver_products)
GROUP BY vendor_key, product_key
