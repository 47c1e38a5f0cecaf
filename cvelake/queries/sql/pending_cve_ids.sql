SELECT * FROM (SELECT coalesce(cve_id, split(rtrim(url, '/'), '/')[-1]) AS cve_id, url FROM cve_id_list)
WHERE cve_id IS NOT NULL AND cve_id NOT IN (SELECT cve_id FROM cve_details UNION SELECT cve_id FROM cve_cleaned)
