SELECT cve_id, title, published_date, age_days AS days_since_published, best_score AS cvss_score,
    best_severity AS cvss_severity, remotely_exploit, if(age_days <= 30, 'urgent', 'overdue') AS alert_kind
FROM scored
WHERE (age_days <= 30 AND best_severity = 'CRITICAL') OR (age_days > 730 AND best_severity IN ('CRITICAL', 'HIGH'))
