SELECT row_number() OVER (ORDER BY parsed_at DESC NULLS LAST, cve_id)::INTEGER AS recency_rank,
    cve_id, title, category, parsed_at AS published_date, url
FROM cve_details bronze LEFT JOIN parsed_dates ON date_text = bronze.published_date
QUALIFY recency_rank <= 100
