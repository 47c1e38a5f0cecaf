SELECT attack_vector,
    CASE attack_vector WHEN 'N' THEN 'Network' WHEN 'A' THEN 'Adjacent Network' WHEN 'L' THEN 'Local'
        WHEN 'P' THEN 'Physical' ELSE 'Unknown' END AS attack_vector_name,
    count(DISTINCT cve_id) AS total_cves,
    count(*) FILTER (best_severity = 'CRITICAL') AS critical_count,
    count(*) FILTER (best_severity = 'HIGH') AS high_count,
    count(*) FILTER (best_severity = 'MEDIUM') AS medium_count, count(*) FILTER (best_severity = 'LOW') AS low_count,
    avg(best_score) AS avg_cvss_score, max(best_score) AS max_cvss_score,
    count(*) FILTER (cve_year >= 2024) AS recent_cves_last_year
FROM (SELECT *, coalesce(v3.metrics['AV'], v2.metrics['AV']) AS attack_vector FROM scored)
WHERE attack_vector IS NOT NULL
GROUP BY attack_vector
