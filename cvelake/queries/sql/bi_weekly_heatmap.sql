SELECT date_trunc('week', published_date)::DATE AS week_start, cve_year, week(published_date)::INTEGER AS week_number,
    count(DISTINCT cve_id) AS total_cves,
    count(*) FILTER (best_severity = 'CRITICAL') AS critical_count,
    count(*) FILTER (best_severity = 'HIGH') AS high_count,
    count(*) FILTER (best_severity = 'MEDIUM') AS medium_count, count(*) FILTER (best_severity = 'LOW') AS low_count,
    avg(best_score) AS avg_cvss_score,
    CASE WHEN critical_count > 10 THEN 'Very High Risk' WHEN critical_count > 5 THEN 'High Risk'
        WHEN high_count > 20 THEN 'Elevated Risk' ELSE 'Normal' END AS risk_level
FROM scored
WHERE published_date >= DATE '2023-10-17'
GROUP BY 1, 2, 3
