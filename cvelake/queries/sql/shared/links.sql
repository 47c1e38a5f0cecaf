-- The bridge rows whose CVE, product and vendor exist.
SELECT bridge_id, cve_id, product_id, product_name, vendor_id, vendor_name, bridge.created_at AS linked_at
FROM bridge_cve_products bridge
JOIN dim_cve USING (cve_id) JOIN dim_products USING (product_id) JOIN dim_vendor USING (vendor_id)
