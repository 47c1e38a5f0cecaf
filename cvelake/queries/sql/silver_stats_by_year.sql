SELECT year(published_date)::INTEGER AS cve_year, count(*) AS total_cves,
    count(*) FILTER (remotely_exploit) AS remotely_exploitable, count(*) FILTER (scores.is_filled) AS with_cvss,
    count(*) FILTER (products.is_filled) AS with_products, count(predicted_category) AS with_prediction
FROM cve_cleaned
LEFT JOIN json_texts scores ON scores.json_text = cvss_scores
LEFT JOIN json_texts products ON products.json_text = affected_products
GROUP BY cve_year
