SELECT time_bucket(INTERVAL 6 HOUR, scraped_at) AS period_start, count(*) AS received, count(*) - count(id) AS rejected,
    count(id) FILTER (arrival = 1 AND id NOT IN (SELECT cve_id FROM cve_details)) AS inserted,
    count(id) FILTER (arrival > 1 OR id IN (SELECT cve_id FROM cve_details)) AS skipped
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY record_id) AS arrival FROM identified_records)
GROUP BY period_start
