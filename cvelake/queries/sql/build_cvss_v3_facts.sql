SELECT cve_id, entry_position, source_name, cvss_version, cvss_score, cvss_severity, cvss_vector,
    metrics['AV'] AS cvss_v3_base_av, metrics['AC'] AS cvss_v3_base_ac, metrics['PR'] AS cvss_v3_base_pr,
    metrics['UI'] AS cvss_v3_base_ui, metrics['S'] AS cvss_v3_base_s, metrics['C'] AS cvss_v3_base_c,
    metrics['I'] AS cvss_v3_base_i, metrics['A'] AS cvss_v3_base_a, cvss_exploitability_score, cvss_impact_score
FROM silver_scores LEFT JOIN vectors USING (cvss_version, cvss_vector)
WHERE family = 'v3'
