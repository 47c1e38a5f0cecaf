SELECT row_number() OVER (ORDER BY published_date DESC NULLS LAST, cve_id)::INTEGER AS recency_rank,
    cve_id, title, category, published_date, url
FROM cve_cleaned
QUALIFY recency_rank <= 100
