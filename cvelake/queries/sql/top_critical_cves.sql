SELECT row_number() OVER (ORDER BY cvss_score DESC, cve_id, fact_id)::INTEGER AS score_rank,
    cve_id, title, cvss_score, cvss_severity
FROM cvss_facts JOIN dim_cve USING (cve_id)
WHERE cvss_version = 'CVSS 3.1' AND cvss_severity = 'CRITICAL' AND cvss_score IS NOT NULL
QUALIFY score_rank <= 10
