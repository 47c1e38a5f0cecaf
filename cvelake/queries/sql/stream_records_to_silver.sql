SELECT cve_id, record_id, title, description, coalesce(nullif(category, ''), 'undefined') AS category,
    published_at AS published_date, modified_at AS last_modified, remotely_exploit, source_identifier, url
FROM assessed_records
WHERE published_at IS NOT NULL AND modified_at IS NOT NULL AND is_rated
