SELECT DISTINCT cve_id, vendor_key, product_key, dense_rank() OVER (ORDER BY pair_order) AS product_id
FROM (SELECT *, min(load_order) OVER (PARTITION BY vendor_key, product_key) AS pair_order FROM silver_products)
