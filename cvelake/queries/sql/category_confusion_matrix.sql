SELECT category AS original_category, predicted_category, count(*) AS cve_count,
    round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS percentage
FROM cve_cleaned
WHERE predicted_category IS NOT NULL
GROUP BY category, predicted_category
