SELECT product_id, vendor_name, product_name, count(DISTINCT cve_id) AS pressing_cves,
    count(DISTINCT cve_id) FILTER (v3.metrics['AV'] = 'N') AS network_cves,
    max(best_score) AS max_cvss_score, max(published_date) AS latest_published
FROM links JOIN scored USING (cve_id)
WHERE best_severity IN ('CRITICAL', 'HIGH') AND coalesce(v3.metrics['AC'], v2.metrics['AC']) = 'L'
    AND v3.metrics['PR'] = 'N' AND v3.metrics['UI'] = 'N'
GROUP BY ALL
