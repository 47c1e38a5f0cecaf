-- The labelled rows of the two corpora, numbered in the order that settles ties.
SELECT 'records' AS corpus, title, trim(category, :white_space) AS class, rank() OVER (ORDER BY record_id) AS place
FROM scraped_records WHERE class NOT IN ('', 'nan', 'None') AND lower(class) != 'unknown'
UNION ALL
SELECT 'silver', title, trim(category, :white_space) AS class, rank() OVER (ORDER BY cve_id)
FROM cve_cleaned WHERE lower(class) NOT IN ('', 'unknown', 'undefined')
