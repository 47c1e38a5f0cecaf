SELECT cve_id, 'score_range' AS rule_name, entry_position FROM silver_scores
WHERE exact_score <= -0.05 OR exact_score >= 10.05
UNION SELECT cve_id, 'severity_length', entry_position FROM silver_scores WHERE len(cvss_severity) > 10
UNION SELECT cve_id, 'vendor_length', entry_position FROM silver_products WHERE len(vendor_name) > 255
UNION SELECT cve_id, 'product_length', entry_position FROM silver_products WHERE len(product_name) > 255
UNION SELECT cve_id, 'metric_length', entry_position
FROM silver_scores JOIN vector_pieces USING (cvss_version, cvss_vector)
WHERE len(metric_value) > if(family = 'v4' AND metric_key = 'AC', 2, 1) AND CASE family
    WHEN 'v2' THEN metric_key IN ('AV', 'AC', 'Au', 'C', 'I', 'A')
    WHEN 'v3' THEN metric_key IN ('AV', 'AC', 'PR', 'UI', 'S', 'C', 'I', 'A')
    ELSE metric_key IN ('AV', 'AT', 'AC', 'VC', 'VI', 'VA', 'SC', 'SI', 'SA') END
