SELECT cve_id, title, published_date, cve_year, age_days AS days_since_published,
    round(age_days / 365.25, 1) AS years_since_published,
    CASE WHEN age_days <= 30 THEN '0-30 days' WHEN age_days <= 90 THEN '31-90 days'
        WHEN age_days <= 180 THEN '91-180 days' WHEN age_days <= 365 THEN '6-12 months'
        WHEN age_days <= 730 THEN '1-2 years' WHEN age_days <= 1825 THEN '2-5 years'
        ELSE '5+ years' END AS age_category,
    best_score AS cvss_score, best_severity AS cvss_severity,
    CASE WHEN age_days <= 30 AND best_severity IN ('CRITICAL', 'HIGH') THEN 'Urgent - New Critical'
        WHEN age_days <= 90 AND best_severity = 'CRITICAL' THEN 'High Priority - Recent Critical'
        WHEN age_days > 730 AND best_severity IN ('CRITICAL', 'HIGH') THEN 'Review - Old High Severity'
        ELSE 'Standard' END AS priority_status,
    remotely_exploit
FROM scored
