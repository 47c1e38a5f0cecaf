-- Silver's valid product entries, numbered in load order.
SELECT cve_id, published_date, entry.* EXCLUDE (json_text),
    row_number() OVER (ORDER BY loaded_at NULLS LAST, cve_id, entry_position) AS load_order
FROM cve_cleaned JOIN valid_product_entries entry ON json_text = affected_products
