WITH v3 AS (SELECT * FROM cvss_facts WHERE cvss_version IN ('CVSS 3.0', 'CVSS 3.1')),
v2 AS (SELECT * FROM cvss_facts WHERE cvss_version = 'CVSS 2.0'),
leader AS (SELECT vendor_name, count(*) AS link_count FROM links GROUP BY vendor_id, vendor_name
    ORDER BY 2 DESC, 1 LIMIT 1)
SELECT count(*) AS total_cves, (SELECT count(*) FROM dim_vendor) AS total_vendors,
    (SELECT count(*) FROM dim_products) AS total_products,
    count(*) FILTER (year(published_date) = 2025) AS cves_current_year,
    count(*) FILTER (year(published_date) = 2024) AS cves_last_year,
    (SELECT count(*) FROM v3 WHERE cvss_severity = 'CRITICAL') AS total_critical_v3,
    (SELECT count(*) FROM v3 WHERE cvss_severity = 'HIGH') AS total_high_v3,
    (SELECT count(*) FROM v3 WHERE cvss_severity = 'MEDIUM') AS total_medium_v3,
    (SELECT count(*) FROM v3 WHERE cvss_severity = 'LOW') AS total_low_v3,
    (SELECT round(sum(100 * cvss_score) / count(cvss_score)) / 100 FROM v3) AS avg_cvss_v3_score,
    (SELECT round(sum(100 * cvss_score) / count(cvss_score)) / 100 FROM v2) AS avg_cvss_v2_score,
    count(*) FILTER (remotely_exploit) AS total_remote_exploits,
    count(*) FILTER (published_date >= DATE '2025-09-17') AS cves_last_30_days,
    (SELECT vendor_name FROM leader) AS top_vendor_by_cves, (SELECT link_count FROM leader) AS top_vendor_cve_count,
    max(last_modified) AS latest_cve_update, max(created_at) AS data_load_timestamp
FROM dim_cve
