SELECT grain, date_trunc(grain, published_date)::DATE AS period_start, count(*) AS total_cves,
    count(*) FILTER (remotely_exploit) AS remote_cves, count(*) FILTER (is_critical) AS critical_cves,
    count(*) FILTER (is_high AND NOT is_critical) AS high_cves
FROM (
    SELECT *, unnest(['week', 'month']) AS grain,
        cve_id IN (SELECT cve_id FROM silver_scores WHERE cvss_severity = 'CRITICAL') AS is_critical,
        cve_id IN (SELECT cve_id FROM silver_scores WHERE cvss_severity = 'HIGH') AS is_high
    FROM cve_cleaned
    WHERE published_date IS NOT NULL)
GROUP BY ALL
