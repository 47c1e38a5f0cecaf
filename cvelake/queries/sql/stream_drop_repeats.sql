SELECT id AS cve_id, scraped_at::DATE AS scrape_day, record_id, scraped_at, title
FROM identified_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, scrape_day ORDER BY record_id) = 1
