-- The first records with their parsed dates, and whether they have ratings.
SELECT record.*, published.parsed_at AS published_at, modified.parsed_at AS modified_at,
    NOT coalesce(is_empty, true) AS is_rated
FROM first_records record
LEFT JOIN parsed_dates published ON published.date_text = published_text
LEFT JOIN parsed_dates modified ON modified.date_text = modified_text
LEFT JOIN json_texts ON json_text = cvss_scores
