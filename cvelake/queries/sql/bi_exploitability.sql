SELECT ac AS attack_complexity,
    CASE ac WHEN 'L' THEN 'Low Complexity' WHEN 'M' THEN 'Medium Complexity' WHEN 'H' THEN 'High Complexity'
        ELSE 'Unknown' END AS complexity_level,
    pr AS privileges_required,
    CASE pr WHEN 'N' THEN 'None Required' WHEN 'L' THEN 'Low Privileges' WHEN 'H' THEN 'High Privileges'
        ELSE 'Not Applicable' END AS privilege_level,
    ui AS user_interaction,
    CASE ui WHEN 'N' THEN 'No Interaction' WHEN 'R' THEN 'Requires Interaction' ELSE 'Unknown' END AS interaction_level,
    count(DISTINCT cve_id) AS total_cves, avg(best_score) AS avg_cvss_score,
    avg(coalesce(v3.cvss_exploitability_score, v2.cvss_exploitability_score)) AS avg_exploitability_score,
    count(*) FILTER (ac = 'L' AND pr = 'N' AND ui = 'N') AS easy_to_exploit_count,
    count(*) FILTER (best_severity = 'CRITICAL') AS critical_count,
    count(*) FILTER (best_severity = 'HIGH') AS high_count
FROM (
    SELECT *, coalesce(v3.metrics['AC'], v2.metrics['AC']) AS ac, v3.metrics['PR'] AS pr,
        coalesce(v3.metrics['UI'], 'N/A') AS ui
    FROM scored)
WHERE ac IS NOT NULL
GROUP BY ac, pr, ui
