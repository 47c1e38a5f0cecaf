SELECT cve_year, count(DISTINCT cve_id) AS total_cves,
    count(DISTINCT cve_id) FILTER (category != 'undefined') AS categorized_cves,
    count(DISTINCT cve_id) FILTER (remotely_exploit) AS remote_exploit_cves,
    count(DISTINCT v2.cve_id) AS cves_with_v2, avg(v2.cvss_score) AS avg_cvss_v2_score,
    count(*) FILTER (v2.cvss_severity = 'HIGH') AS high_severity_v2,
    count(*) FILTER (v2.cvss_severity = 'CRITICAL') AS critical_severity_v2,
    count(DISTINCT v3.cve_id) AS cves_with_v3, avg(v3.cvss_score) AS avg_cvss_v3_score,
    count(*) FILTER (v3.cvss_severity = 'HIGH') AS high_severity_v3,
    count(*) FILTER (v3.cvss_severity = 'CRITICAL') AS critical_severity_v3,
    count(DISTINCT v4.cve_id) AS cves_with_v4, avg(v4.cvss_score) AS avg_cvss_v4_score,
    min(published_date) AS first_cve_date, max(published_date) AS last_cve_date
FROM scored
GROUP BY cve_year
