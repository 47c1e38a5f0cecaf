-- The entries of each JSON text that have a known version and a vector.
SELECT *
FROM (
    SELECT json_text, entry_position, entry ->> 'version' AS cvss_version, 'v' || cvss_version[6] AS family,
        coalesce(nullif(entry ->> 'source_identifier', ''), entry ->> 'source').replace(chr(160), ' ') AS given_source,
        coalesce(nullif(trim(left(trim(given_source, :white_space), 100), :white_space), ''), 'unknown') AS source_name,
        base.exact_score, base.stored_score AS cvss_score, entry ->> 'severity' AS cvss_severity,
        trim(replace(entry ->> 'vector', chr(160), ' '), :white_space) AS cvss_vector,
        exploitability.stored_score AS cvss_exploitability_score, impact.stored_score AS cvss_impact_score
    FROM json_entries
    LEFT JOIN score_numbers base ON base.score_text = (entry ->> 'score')
    LEFT JOIN score_numbers exploitability ON exploitability.score_text = (entry ->> 'exploitability_score')
    LEFT JOIN score_numbers impact ON impact.score_text = (entry ->> 'impact_score'))
WHERE cvss_version IN ('CVSS 2.0', 'CVSS 3.0', 'CVSS 3.1', 'CVSS 4.0') AND cvss_vector != ''
