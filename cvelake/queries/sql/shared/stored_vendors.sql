-- Gold's vendors with the key that names are matched by.
SELECT vendor_id, lower(trim(replace(vendor_name, chr(160), ' '), :white_space)) AS vendor_key FROM dim_vendor
