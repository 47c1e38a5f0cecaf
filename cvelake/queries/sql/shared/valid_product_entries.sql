-- The entries of each JSON text that name a vendor and a product.
SELECT *, lower(vendor_name) AS vendor_key, lower(product_name) AS product_key
FROM (
    SELECT json_text, entry_position,
        trim(replace(entry ->> 'vendor', chr(160), ' '), :white_space) AS vendor_name,
        trim(replace(entry ->> 'product', chr(160), ' '), :white_space) AS product_name
    FROM json_entries)
WHERE vendor_name != '' AND product_name != ''
