-- Every JSON text of the three layers: whether it is valid, empty or filled, and its elements.
SELECT json_text, json_kind, json_kind IS NOT NULL AS is_valid,
    coalesce(json_kind = 'NULL' OR json(body)::VARCHAR IN ('[]', '{}'), true) AS is_empty,
    coalesce(json_kind IN ('ARRAY', 'OBJECT'), false) AND NOT is_empty AS is_filled,
    CASE WHEN json_kind = 'ARRAY' THEN json_extract(body, '$[*]') WHEN is_filled THEN [json(body)] END AS elements
FROM (
    SELECT DISTINCT json_text, if(json_valid(json_text) AND json_text != 'nan', json_text, NULL) AS body,
        json_type(body) AS json_kind
    FROM (
        SELECT unnest([affected_products, cvss_scores]) AS json_text FROM scraped_records
        UNION ALL SELECT unnest([affected_products, cvss_scores]) FROM cve_details
        UNION ALL SELECT unnest([affected_products, cvss_scores]) FROM cve_cleaned))
