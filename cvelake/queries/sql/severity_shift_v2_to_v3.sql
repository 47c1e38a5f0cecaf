SELECT v2.cvss_severity AS cvss_v2_severity, v3.cvss_severity AS cvss_v3_severity, count(*) AS scored_rows,
    count(DISTINCT cve_id) AS total_cves, count(*) / sum(count(*)) OVER () AS share,
    avg(v3.cvss_score - v2.cvss_score) AS avg_score_difference
FROM scored
WHERE v2.cvss_severity IS NOT NULL AND v3.cvss_severity IS NOT NULL
GROUP BY 1, 2
