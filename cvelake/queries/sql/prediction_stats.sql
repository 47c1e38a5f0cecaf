SELECT count(*) AS total_cves, count(predicted_category) AS predicted_count,
    total_cves - predicted_count AS unpredicted_count,
    round(10000 * predicted_count / nullif(total_cves, 0)) / 100 AS prediction_rate,
    count(*) FILTER (category = predicted_category) AS matches,
    round(10000 * matches / nullif(predicted_count, 0)) / 100 AS accuracy
FROM cve_cleaned
