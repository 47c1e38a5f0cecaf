-- The facts that reports use: all of version 4, and the primary source's of the others.
SELECT * FROM cvss_facts LEFT JOIN vectors USING (cvss_version, cvss_vector)
WHERE cvss_version = 'CVSS 4.0'
    OR source_id IN (SELECT source_id FROM dim_cvss_source WHERE source_name = 'analyst@registry.example')
