SELECT vendor_id, vendor_name, product_id, product_name, count(DISTINCT bridge_id) AS product_cves,
    count(*) FILTER (best_severity = 'CRITICAL') AS critical_cves,
    count(*) FILTER (best_severity = 'HIGH') AS high_cves,
    count(*) FILTER (best_severity = 'MEDIUM') AS medium_cves, count(*) FILTER (best_severity = 'LOW') AS low_cves,
    avg(best_score) AS avg_cvss_score, min(published_date) AS first_vulnerability,
    max(published_date) AS latest_vulnerability, max(cve_year) AS latest_year,
    CASE WHEN latest_vulnerability >= DATE '2025-04-17' THEN 'Active Threats'
        WHEN latest_vulnerability >= DATE '2023-10-17' THEN 'Recent History'
        ELSE 'Legacy Vulnerabilities' END AS threat_status,
    CASE WHEN critical_cves > 0 THEN 'P1 - Critical' WHEN high_cves > 10 THEN 'P2 - High'
        WHEN product_cves > 50 THEN 'P3 - Monitor' ELSE 'P4 - Low Priority' END AS priority_level
FROM links JOIN scored USING (cve_id)
GROUP BY 1, 2, 3, 4
