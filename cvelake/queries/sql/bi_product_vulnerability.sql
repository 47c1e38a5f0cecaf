SELECT product_id, product_name, vendor_id, vendor_name, count(DISTINCT bridge_id) AS total_cves,
    count(*) FILTER (best_severity = 'CRITICAL') AS critical_count,
    count(*) FILTER (best_severity = 'HIGH') AS high_count,
    count(*) FILTER (best_severity = 'MEDIUM') AS medium_count, count(*) FILTER (best_severity = 'LOW') AS low_count,
    avg(best_score) AS avg_cvss_score, max(best_score) AS max_cvss_score, min(best_score) AS min_cvss_score,
    count(*) FILTER (remotely_exploit) AS remote_exploit_count,
    min(published_date) AS first_cve_date, max(published_date) AS last_cve_date, max(cve_year) AS last_cve_year,
    CASE WHEN last_cve_date >= DATE '2024-10-17' THEN 'Active' WHEN last_cve_date >= DATE '2022-10-17' THEN 'Recent'
        ELSE 'Old' END AS activity_status
FROM links JOIN scored USING (cve_id)
GROUP BY 1, 2, 3, 4
