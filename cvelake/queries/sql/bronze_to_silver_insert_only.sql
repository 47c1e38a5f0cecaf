SELECT * EXCLUDE (created_at, updated_at), false AS inserted FROM cve_cleaned
UNION ALL
SELECT *, true FROM cleaned_bronze WHERE cve_id NOT IN (SELECT cve_id FROM cve_cleaned)
