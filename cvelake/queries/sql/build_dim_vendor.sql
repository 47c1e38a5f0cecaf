SELECT row_number() OVER (ORDER BY min(load_order)) AS vendor_id, arg_min(vendor_name, load_order) AS vendor_name,
    count(DISTINCT product_key) AS total_products, count(*) AS total_cves,
    min(published_date) AS first_cve_date, max(published_date) AS last_cve_date
FROM silver_products
GROUP BY vendor_key
