SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER AS category_rank, category, count(*) AS cve_count,
    round(10000 * cve_count / (SELECT count(*) FROM cve_details)) / 100 AS share_pct
FROM cve_details
WHERE category IS NOT NULL
GROUP BY category
QUALIFY category_rank <= 5
