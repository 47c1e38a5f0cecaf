-- Each pattern is an array of flat objects, so each of them must lie within one element of the stored array.
WITH searches (json_column, pattern) AS (VALUES
    ('cvss_scores', '[{"version": "CVSS 3.1", "severity": "CRITICAL"}]'),
    ('cvss_scores', '[{"version": "CVSS 3.1"}, {"version": "CVSS 4.0"}]'),
    ('cvss_scores', '[{"severity": "CRITICAL"}, {"severity": "MEDIUM"}]'),
    ('affected_products', '[{"vendor": ""}]')),
wanted AS (SELECT *, unnest(json_extract(pattern, '$[*]')) AS element FROM searches),
stored AS (UNPIVOT (SELECT cve_id, affected_products, cvss_scores FROM cve_cleaned)
    ON affected_products, cvss_scores INTO NAME json_column VALUE json_text)
SELECT json_column, pattern, cve_id
FROM stored
JOIN json_entries USING (json_text)
JOIN wanted USING (json_column)
WHERE json_kind = 'ARRAY' AND list_bool_and(list_transform(json_keys(element),
    lambda name: json_extract(entry, name)::VARCHAR IS NOT DISTINCT FROM json_extract(element, name)::VARCHAR))
GROUP BY json_column, pattern, cve_id
HAVING count(DISTINCT element) = json_array_length(pattern)
