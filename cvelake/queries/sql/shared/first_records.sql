-- The first record of each id, with text and flag normalised as bronze stores them.
SELECT id AS cve_id, record_id, scraped_at, affected_products, cvss_scores,
    published_date AS published_text, last_modified AS modified_text,
    nullif(nullif(trim(
        COLUMNS(['title', 'description', 'published_date', 'last_modified', 'source_identifier', 'category', 'url']),
        :white_space), 'nan'), 'None'),
    CASE WHEN flag IN ('true', 'yes', 'yes !', 'y', '1', 'remote', 'remotely exploitable', 'available') THEN true
        WHEN flag IN ('false', 'no', 'n', '0', 'local', 'not remotely exploitable', 'unavailable', 'na', 'n/a', '-', '')
        THEN false END AS remotely_exploit
FROM (
    SELECT * REPLACE (coalesce(source_identifier, legacy_source) AS source_identifier),
        lower(trim(remotely_exploit, :white_space)) AS flag
    FROM identified_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id) = 1)
