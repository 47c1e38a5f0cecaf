SELECT c AS confidentiality_impact, coalesce(levels[c], 'Unknown') AS confidentiality_level,
    i AS integrity_impact, coalesce(levels[i], 'Unknown') AS integrity_level,
    a AS availability_impact, coalesce(levels[a], 'Unknown') AS availability_level,
    count(DISTINCT cve_id) AS total_cves, avg(best_score) AS avg_cvss_score,
    if(c = 'H' AND i = 'H' AND a = 'H', 'Full CIA Impact', 'Partial Impact') AS impact_type
FROM (
    SELECT *, coalesce(v3.metrics['C'], v2.metrics['C']) AS c, coalesce(v3.metrics['I'], v2.metrics['I']) AS i,
        coalesce(v3.metrics['A'], v2.metrics['A']) AS a,
        MAP {'H': 'High', 'L': 'Low', 'N': 'None/Partial', 'P': 'None/Partial'} AS levels
    FROM scored)
WHERE coalesce(c, i, a) IS NOT NULL
GROUP BY ALL
