SELECT date_trunc('month', published_date)::DATE AS month_start, cve_year, month(published_date)::INTEGER AS month_num,
    count(DISTINCT scored.cve_id) AS total_cves, count(DISTINCT scored.cve_id) FILTER (remotely_exploit) AS remote_cves,
    count(*) FILTER (best_severity = 'CRITICAL') AS critical_count,
    count(*) FILTER (best_severity = 'HIGH') AS high_count,
    count(*) FILTER (best_severity = 'MEDIUM') AS medium_count, count(*) FILTER (best_severity = 'LOW') AS low_count,
    avg(best_score) AS avg_cvss_score, count(DISTINCT links.vendor_id) AS affected_vendors_count,
    count(DISTINCT links.product_id) AS affected_products_count
FROM scored LEFT JOIN bridge_cve_products USING (cve_id) LEFT JOIN links USING (bridge_id)
WHERE published_date >= DATE '2010-01-01'
GROUP BY ALL
