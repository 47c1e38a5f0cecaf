SELECT source_id, source_name, false AS is_new FROM dim_cvss_source
UNION ALL
SELECT (SELECT coalesce(max(source_id), 0) FROM dim_cvss_source) + row_number() OVER (ORDER BY source_name), *, true
FROM (SELECT source_name FROM silver_scores EXCEPT SELECT source_name FROM dim_cvss_source)
