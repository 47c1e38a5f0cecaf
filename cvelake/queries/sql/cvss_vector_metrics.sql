SELECT cve_id, entry_position, CASE
        WHEN family = 'v2' AND metric_key IN ('AV', 'AC', 'Au', 'C', 'I', 'A') THEN 'cvss_v2_'
        WHEN family = 'v3' AND metric_key IN ('AV', 'AC', 'PR', 'UI', 'S', 'C', 'I', 'A') THEN 'cvss_v3_base_'
        WHEN family = 'v3' AND metric_key IN ('E', 'RL', 'RC') THEN 'cvss_v3_temp_'
        WHEN family = 'v3' AND metric_key IN ('CR', 'IR', 'AR', 'MAV', 'MAC', 'MPR', 'MUI', 'MS', 'MC', 'MI', 'MA')
            THEN 'cvss_v3_env_'
        WHEN family = 'v4' THEN 'cvss_v4_'
    END || lower(metric_key) AS metric_name, metric_value
FROM silver_scores JOIN vector_pieces USING (cvss_version, cvss_vector)
WHERE metric_name IS NOT NULL
