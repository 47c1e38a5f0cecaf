SELECT coalesce(predicted_category, nullif(category, 'undefined'), 'uncategorized') AS category_name,
    count(DISTINCT cve_id) AS total_cves, count(DISTINCT cve_id) FILTER (remotely_exploit) AS remote_exploit_count,
    count(*) FILTER (best_severity = 'LOW') AS low_severity,
    count(*) FILTER (best_severity = 'MEDIUM') AS medium_severity,
    count(*) FILTER (best_severity = 'HIGH') AS high_severity,
    count(*) FILTER (best_severity = 'CRITICAL') AS critical_severity,
    avg(best_score) AS avg_cvss_score, max(best_score) AS max_cvss_score, min(best_score) AS min_cvss_score,
    min(published_date) AS first_cve_date, max(published_date) AS last_cve_date, max(cve_year) AS latest_year
FROM scored
GROUP BY category_name
