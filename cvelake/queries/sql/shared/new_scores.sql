-- Silver's score entries that match no stored fact in CVE, family, source and vector.
SELECT * FROM silver_scores entry
WHERE NOT EXISTS (
    SELECT 1 FROM cvss_facts fact JOIN dim_cvss_source rater USING (source_id)
    WHERE fact.cve_id = entry.cve_id AND rater.source_name = entry.source_name AND fact.cvss_vector = entry.cvss_vector
        AND fact.cvss_version IN ('CVSS 2.0', 'CVSS 3.0', 'CVSS 3.1', 'CVSS 4.0')
        AND 'v' || fact.cvss_version[6] = entry.family)
