SELECT DISTINCT ON (
        cve_id, v2.cvss_score, v2.cvss_severity, v3.cvss_score, v3.cvss_severity, v4.cvss_score, v4.cvss_severity,
        v2.metrics['AV'], v2.metrics['AC'], v2.metrics['C'], v2.metrics['I'], v2.metrics['A'],
        v3.metrics['AV'], v3.metrics['AC'], v3.metrics['C'], v3.metrics['I'], v3.metrics['A'])
    cve_id, published_date, published_date::DATE AS published_date_only, last_modified, cve_year,
    month(published_date)::INTEGER AS published_month, quarter(published_date)::INTEGER AS published_quarter,
    strftime(published_date, '%Y-%m') AS year_month, cve_year || '-Q' || quarter(published_date) AS year_quarter,
    title, category, predicted_category, remotely_exploit, best_score AS cvss_score, best_severity AS cvss_severity,
    (SELECT count(DISTINCT product_id) FROM links WHERE cve_id = scored.cve_id) AS affected_products_count,
    (SELECT count(DISTINCT vendor_id) FROM links WHERE cve_id = scored.cve_id) AS affected_vendors_count,
    coalesce(v3.metrics['AV'], v2.metrics['AV']) AS attack_vector,
    coalesce(v3.metrics['AC'], v2.metrics['AC']) AS attack_complexity,
    coalesce(v3.metrics['C'], v2.metrics['C']) AS confidentiality_impact,
    coalesce(v3.metrics['I'], v2.metrics['I']) AS integrity_impact,
    coalesce(v3.metrics['A'], v2.metrics['A']) AS availability_impact
FROM scored
