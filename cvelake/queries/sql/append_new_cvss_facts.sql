SELECT cve_id, entry_position, source_name, cvss_version, cvss_vector, cvss_score FROM new_scores
