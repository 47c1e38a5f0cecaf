SELECT cve_id,
    (SELECT list({id: entry ->> 'id', vendor: entry ->> 'vendor', product: entry ->> 'product'} ORDER BY entry_position)
        FROM json_entries WHERE json_text = silver.affected_products) AS affected_products,
    (SELECT list({
            score: entry ->> 'score', version: entry ->> 'version', severity: entry ->> 'severity',
            vector: entry ->> 'vector', exploitability_score: entry ->> 'exploitability_score',
            impact_score: entry ->> 'impact_score',
            source_identifier: coalesce(entry ->> 'source_identifier', entry ->> 'source')} ORDER BY entry_position)
        FROM json_entries WHERE json_text = silver.cvss_scores) AS cvss_scores
FROM cve_cleaned silver
