SELECT column_name, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    round(100 * sum(bytes) / count(bytes)) / 100 AS avg_bytes, max(bytes)::INTEGER AS max_bytes
FROM (SELECT strlen(COLUMNS(* EXCLUDE (remotely_exploit, loaded_at))) FROM cve_details)
UNPIVOT INCLUDE NULLS (bytes FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
