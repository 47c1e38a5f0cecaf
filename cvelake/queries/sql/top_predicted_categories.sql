SELECT predicted_category, count(*) AS cve_count, round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS percentage,
    min(published_date) AS first_seen, max(published_date) AS last_seen
FROM cve_cleaned
WHERE predicted_category IS NOT NULL
GROUP BY predicted_category
ORDER BY cve_count DESC, predicted_category
LIMIT 20
