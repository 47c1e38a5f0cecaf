SELECT id AS cve_id, record_id, parsed_at AS last_modified, title, description, cvss_scores
FROM identified_records record JOIN parsed_dates ON date_text = record.last_modified
WHERE id IS NOT NULL AND parsed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY parsed_at DESC, record_id) = 1
