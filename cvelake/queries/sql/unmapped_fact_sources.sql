SELECT family, count(*) - count(missing) AS mapped_facts, count(missing) AS unmapped_facts,
    count(DISTINCT missing) AS unmapped_sources, list_sort(list_distinct(list(missing)))[:5] AS examples
FROM (
    SELECT family, if(source_name IN (SELECT source_name FROM dim_cvss_source), NULL, source_name) AS missing
    FROM silver_scores)
GROUP BY family
