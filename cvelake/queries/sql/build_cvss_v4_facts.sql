SELECT cve_id, entry_position, source_name, cvss_score, cvss_severity, cvss_vector,
    metrics['AV'] AS cvss_v4_av, metrics['AT'] AS cvss_v4_at, metrics['AC'] AS cvss_v4_ac,
    metrics['VC'] AS cvss_v4_vc, metrics['VI'] AS cvss_v4_vi, metrics['VA'] AS cvss_v4_va,
    metrics['SC'] AS cvss_v4_sc, metrics['SI'] AS cvss_v4_si, metrics['SA'] AS cvss_v4_sa
FROM silver_scores LEFT JOIN vectors USING (cvss_version, cvss_vector)
WHERE family = 'v4'
