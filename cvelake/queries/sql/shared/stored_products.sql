-- Gold's products with the keys that names are matched by.
SELECT product_id, vendor_key, lower(trim(replace(product_name, chr(160), ' '), :white_space)) AS product_key
FROM dim_products JOIN stored_vendors USING (vendor_id)
