-- Silver's valid score entries.
SELECT cve_id, entry.* EXCLUDE (json_text) FROM cve_cleaned JOIN valid_score_entries entry ON json_text = cvss_scores
