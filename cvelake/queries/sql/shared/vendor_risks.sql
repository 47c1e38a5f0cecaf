-- The severity mix and risk score of each linked vendor.
SELECT vendor_id, vendor_name,
    (SELECT count(*) FROM dim_products WHERE vendor_id = link.vendor_id) AS total_products,
    count(DISTINCT bridge_id) AS total_cves, count(DISTINCT cve_id) AS actual_cve_count,
    count(DISTINCT product_id) AS affected_products,
    count(*) FILTER (best_severity = 'CRITICAL') AS critical_cves,
    count(*) FILTER (best_severity = 'HIGH') AS high_cves,
    count(*) FILTER (best_severity = 'MEDIUM') AS medium_cves, count(*) FILTER (best_severity = 'LOW') AS low_cves,
    avg(best_score) AS avg_cvss_score, max(best_score) AS max_cvss_score,
    round(100 * (10 * critical_cves + 5 * high_cves + 2 * medium_cves + low_cves) / actual_cve_count) / 100
        AS risk_score,
    min(published_date) AS first_cve_date, max(published_date) AS last_cve_date,
    (last_cve_date::DATE - first_cve_date::DATE)::INTEGER AS days_with_cves
FROM links link JOIN scored USING (cve_id)
GROUP BY vendor_id, vendor_name
