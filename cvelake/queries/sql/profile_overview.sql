WITH versions AS (
    SELECT CASE WHEN version LIKE '%CVSS 2.0%' THEN 2 WHEN version LIKE '%CVSS 3%' THEN 3
        WHEN version LIKE '%CVSS 4.0%' THEN 4 END AS major
    FROM (SELECT entry ->> 'version' AS version FROM cve_details JOIN json_entries ON json_text = cvss_scores
        WHERE json_kind = 'ARRAY'))
SELECT count(*) AS total_rows, count(parsed_at) AS valid_dates,
    min(parsed_at) AS first_published, max(parsed_at) AS last_published,
    count(*) FILTER (NOT scores.is_empty) AS with_cvss,
    round(10000 * with_cvss / nullif(total_rows, 0)) / 100 AS with_cvss_pct,
    count(*) FILTER (NOT products.is_empty) AS with_products,
    round(10000 * with_products / nullif(total_rows, 0)) / 100 AS with_products_pct,
    (SELECT count(*) FROM versions WHERE major = 2) AS v2_entries,
    (SELECT count(*) FROM versions WHERE major = 3) AS v3_entries,
    (SELECT count(*) FROM versions WHERE major = 4) AS v4_entries,
    count(DISTINCT category) AS distinct_categories
FROM cve_details
LEFT JOIN parsed_dates ON date_text = published_date
LEFT JOIN json_texts scores ON scores.json_text = cvss_scores
LEFT JOIN json_texts products ON products.json_text = affected_products
