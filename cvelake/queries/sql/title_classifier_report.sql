SELECT count(*) AS total_rows, count(*) FILTER (is_known) AS known_rows,
    count(*) FILTER (is_known AND category = class) AS correct_rows, correct_rows / nullif(known_rows, 0) AS accuracy
FROM (
    SELECT *, 'records' AS corpus, category NOT IN ('', 'nan', 'None') AND lower(category) != 'unknown' AS is_known
    FROM scraped_records)
LEFT JOIN title_predictions USING (corpus, title)
