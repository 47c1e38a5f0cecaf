SELECT cve_id, published.parsed_at AS published_at, modified.parsed_at AS modified_at
FROM cve_details
LEFT JOIN parsed_dates published ON published.date_text = published_date
LEFT JOIN parsed_dates modified ON modified.date_text = last_modified
