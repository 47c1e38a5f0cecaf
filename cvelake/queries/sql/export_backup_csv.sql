SELECT coalesce(COLUMNS(['cve_id', 'title', 'description', 'published_date', 'last_modified', 'remotely_exploit']), ''),
    coalesce(source_identifier, legacy_source, '') AS source_identifier, coalesce(category, '') AS category,
    coalesce(COLUMNS(['affected_products', 'cvss_scores']), '[]'), coalesce(url, '') AS url
FROM scraped_records
