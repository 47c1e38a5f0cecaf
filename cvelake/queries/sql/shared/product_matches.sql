-- Each vendor and product pair of silver, with the lowest ids that gold stores for these names.
SELECT DISTINCT vendor_key, product_key,
    (SELECT min(vendor_id) FROM stored_vendors WHERE vendor_key = entry.vendor_key) AS stored_vendor_id,
    (SELECT min(product_id) FROM stored_products
        WHERE vendor_key = entry.vendor_key AND product_key = entry.product_key) AS stored_product_id
FROM silver_products entry
