SELECT cve_id, title, description, category, predicted_category, published_date, last_modified, cve_year,
    remotely_exploit, source_identifier,
    v2.fact_id AS cvss_v2_id, v2.cvss_score AS cvss_v2_score, v2.cvss_severity AS cvss_v2_severity,
    v2.cvss_vector AS cvss_v2_vector, v2.metrics['AV'] AS cvss_v2_av, v2.metrics['AC'] AS cvss_v2_ac,
    v2.metrics['Au'] AS cvss_v2_au, v2.metrics['C'] AS cvss_v2_c, v2.metrics['I'] AS cvss_v2_i,
    v2.metrics['A'] AS cvss_v2_a, v2.cvss_exploitability_score AS cvss_v2_exploitability,
    v2.cvss_impact_score AS cvss_v2_impact,
    v3.fact_id AS cvss_v3_id, v3.cvss_version AS cvss_v3_version, v3.cvss_score AS cvss_v3_score,
    v3.cvss_severity AS cvss_v3_severity, v3.cvss_vector AS cvss_v3_vector, v3.metrics['AV'] AS cvss_v3_base_av,
    v3.metrics['AC'] AS cvss_v3_base_ac, v3.metrics['PR'] AS cvss_v3_base_pr, v3.metrics['UI'] AS cvss_v3_base_ui,
    v3.metrics['S'] AS cvss_v3_base_s, v3.metrics['C'] AS cvss_v3_base_c, v3.metrics['I'] AS cvss_v3_base_i,
    v3.metrics['A'] AS cvss_v3_base_a, v3.cvss_exploitability_score AS cvss_v3_exploitability,
    v3.cvss_impact_score AS cvss_v3_impact,
    v4.fact_id AS cvss_v4_id, v4.cvss_score AS cvss_v4_score, v4.cvss_severity AS cvss_v4_severity,
    v4.cvss_vector AS cvss_v4_vector, v4.metrics['AV'] AS cvss_v4_av, v4.metrics['AT'] AS cvss_v4_at,
    v4.metrics['AC'] AS cvss_v4_ac, v4.metrics['VC'] AS cvss_v4_vc, v4.metrics['VI'] AS cvss_v4_vi,
    v4.metrics['VA'] AS cvss_v4_va, v4.metrics['SC'] AS cvss_v4_sc, v4.metrics['SI'] AS cvss_v4_si,
    v4.metrics['SA'] AS cvss_v4_sa,
    best_score AS best_cvss_score, coalesce(best_severity, 'UNKNOWN') AS best_cvss_severity,
    CASE WHEN v4.cvss_score IS NOT NULL THEN 'CVSS V4' WHEN v3.cvss_score IS NOT NULL THEN 'CVSS V3'
        WHEN v2.cvss_score IS NOT NULL THEN 'CVSS V2' ELSE 'NO CVSS' END AS primary_cvss_version
FROM scored
