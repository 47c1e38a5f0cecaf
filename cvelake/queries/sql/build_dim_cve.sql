SELECT cve_id, coalesce(title, 'Unknown') AS title, description, category, predicted_category,
    published AS published_date, coalesce(last_modified, published) AS last_modified,
    coalesce(loaded_at, TIMESTAMP '2025-10-17') AS loaded_at, year(published)::INTEGER AS cve_year, remotely_exploit,
    nullif(trim(replace(source_identifier, chr(160), ' '), :white_space), '') AS source_identifier
FROM (SELECT *, coalesce(published_date, TIMESTAMP '2025-10-17') AS published FROM cve_cleaned)
