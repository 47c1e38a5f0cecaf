SELECT table_name, year(published_date)::INTEGER AS cve_year, count(*) AS row_count,
    count(DISTINCT cve_id) AS cve_count, min(published_date) AS first_published, max(published_date) AS last_published,
    count(*) FILTER (published_date >= TIMESTAMP '2023-10-17') AS recent_rows
FROM (
    SELECT 'cve_cleaned' AS table_name, cve_id, published_date FROM cve_cleaned
    UNION ALL SELECT 'dim_cve', cve_id, published_date FROM dim_cve
    UNION ALL SELECT 'cvss_facts', cve_id, published_date FROM cvss_facts LEFT JOIN dim_cve USING (cve_id))
GROUP BY ALL
