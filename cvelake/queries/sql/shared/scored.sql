-- Every combination of each CVE's v2, v3 and v4 facts.
SELECT cve.*, year(published_date)::INTEGER AS cve_year, v2, v3, v4,
    coalesce(v4.cvss_score, v3.cvss_score, v2.cvss_score) AS best_score,
    coalesce(v4.cvss_severity, v3.cvss_severity, v2.cvss_severity) AS best_severity,
    (DATE '2025-10-17' - published_date::DATE)::INTEGER AS age_days
FROM dim_cve cve
LEFT JOIN counted_facts v2 ON v2.cve_id = cve.cve_id AND v2.cvss_version = 'CVSS 2.0'
LEFT JOIN counted_facts v3 ON v3.cve_id = cve.cve_id AND v3.cvss_version IN ('CVSS 3.0', 'CVSS 3.1')
LEFT JOIN counted_facts v4 ON v4.cve_id = cve.cve_id AND v4.cvss_version = 'CVSS 4.0'
