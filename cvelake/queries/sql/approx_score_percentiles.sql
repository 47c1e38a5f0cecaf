SELECT year(published_date)::INTEGER AS cve_year, cvss_version, count(*) AS fact_count, min(cvss_score) AS min_score,
    quantile_disc(cvss_score, 0.25) AS p25, quantile_disc(cvss_score, 0.5) AS p50,
    quantile_disc(cvss_score, 0.75) AS p75, quantile_disc(cvss_score, 0.95) AS p95, max(cvss_score) AS max_score
FROM cvss_facts JOIN dim_cve USING (cve_id)
WHERE cvss_score IS NOT NULL
GROUP BY ALL
