SELECT *, cve_id[5:8]::INTEGER AS cve_year FROM cve_id_list WHERE regexp_matches(cve_id, '^CVE-202[0-4]-')
