SELECT cve_id, entry_position, source_name, cvss_score, cvss_severity, cvss_vector,
    metrics['AV'] AS cvss_v2_av, metrics['AC'] AS cvss_v2_ac, metrics['Au'] AS cvss_v2_au,
    metrics['C'] AS cvss_v2_c, metrics['I'] AS cvss_v2_i, metrics['A'] AS cvss_v2_a,
    cvss_exploitability_score, cvss_impact_score
FROM silver_scores LEFT JOIN vectors USING (cvss_version, cvss_vector)
WHERE family = 'v2'
