SELECT count(*) AS total_cves, avg(best_score) AS avg_cvss_score,
    count(*) FILTER (best_severity = 'CRITICAL') AS critical_count, count(*) FILTER (best_score >= 7) AS high_risk_cves,
    high_risk_cves / greatest(total_cves, 1) AS risk_share
FROM scored
