SELECT category, count(*) AS total_cves, min(published_date) AS first_cve_date, max(published_date) AS last_cve_date,
    count(*) FILTER (remotely_exploit) AS remotely_exploitable, count(predicted_category) AS with_prediction
FROM cve_cleaned
GROUP BY category
