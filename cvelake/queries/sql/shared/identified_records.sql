-- The scraped records with their trimmed `id`, null where they have none.
SELECT *, if(trim(cve_id, :white_space) IN ('', 'nan', 'None'), NULL, trim(cve_id, :white_space)) AS id
FROM scraped_records
