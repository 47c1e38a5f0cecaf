SELECT * FROM cve_details WHERE cve_id IN (SELECT cve_id FROM cve_id_list)
