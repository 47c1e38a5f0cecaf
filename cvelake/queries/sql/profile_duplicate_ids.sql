SELECT cve_id, count(*) AS row_count, row_count - 1 AS duplicate_rows, count(DISTINCT record_id) AS distinct_records,
    min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM scraped_records
GROUP BY cve_id
HAVING row_count > 1
