-- The bronze rows that survive cleaning, as silver stores them.
SELECT cve_id, title, description, coalesce(nullif(category, ''), 'undefined') AS category,
    NULL::VARCHAR AS predicted_category, published.parsed_at AS published_date, modified.parsed_at AS last_modified,
    loaded_at, remotely_exploit, source_identifier,
    if(products.is_filled, bronze.affected_products, NULL) AS affected_products,
    if(scores.is_filled, bronze.cvss_scores, NULL) AS cvss_scores, url
FROM cve_details bronze
JOIN parsed_dates published ON published.date_text = bronze.published_date
JOIN parsed_dates modified ON modified.date_text = bronze.last_modified
JOIN json_texts scores ON scores.json_text = bronze.cvss_scores
LEFT JOIN json_texts products ON products.json_text = bronze.affected_products
WHERE trim(cve_id, :white_space) != '' AND published.parsed_at IS NOT NULL AND modified.parsed_at IS NOT NULL
    AND NOT scores.is_empty
