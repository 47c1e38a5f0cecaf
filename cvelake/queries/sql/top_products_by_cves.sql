SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INTEGER AS product_rank,
    product_id, vendor_name, product_name, count(*) AS total_cves,
    min(published_date) AS first_cve_date, max(published_date) AS last_cve_date
FROM links JOIN dim_cve USING (cve_id)
GROUP BY product_id, vendor_name, product_name
QUALIFY product_rank <= 20
