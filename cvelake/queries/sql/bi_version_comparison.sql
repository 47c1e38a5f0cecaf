SELECT cve_id, title, published_date, cve_year, v2.cvss_score AS cvss_v2_score, v2.cvss_severity AS cvss_v2_severity,
    v3.cvss_score AS cvss_v3_score, v3.cvss_severity AS cvss_v3_severity, v3.cvss_version AS cvss_v3_version,
    v4.cvss_score AS cvss_v4_score, v4.cvss_severity AS cvss_v4_severity,
    v3.cvss_score - v2.cvss_score AS score_difference_v3_vs_v2,
    CASE WHEN v2.cvss_severity IS NULL OR v3.cvss_severity IS NULL THEN 'N/A'
        WHEN v2.cvss_severity = v3.cvss_severity THEN 'Same' ELSE 'Changed' END AS severity_change,
    (v2.cvss_score IS NOT NULL)::INTEGER AS has_v2, (v3.cvss_score IS NOT NULL)::INTEGER AS has_v3,
    (v4.cvss_score IS NOT NULL)::INTEGER AS has_v4
FROM scored
WHERE best_score IS NOT NULL
