WITH delivered AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY record_id) - 1) // count(*) OVER () AS delivery
    FROM (SELECT DISTINCT record_id, scraped_at, cvss_scores FROM scraped_records)),
judged AS (
    SELECT date_trunc('week', scraped_at)::DATE AS week_start,
        date_trunc('millisecond', max(scraped_at) OVER ()) - INTERVAL 24 HOUR AS last_horizon,
        coalesce(scraped_at <= date_trunc('millisecond', max(scraped_at) OVER earlier) - INTERVAL 24 HOUR, false)
            AS is_late,
        EXISTS (FROM valid_score_entries WHERE json_text = cvss_scores AND cvss_severity = 'CRITICAL') AS is_critical,
        EXISTS (FROM valid_score_entries WHERE json_text = cvss_scores AND cvss_severity = 'HIGH') AS is_high
    FROM delivered
    WINDOW earlier AS (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT week_start, week_start + 7 <= last_horizon AS closed, count(*) FILTER (NOT is_late) AS on_time_records,
    count(*) FILTER (NOT is_late AND is_critical) AS critical_records,
    count(*) FILTER (NOT is_late AND is_high AND NOT is_critical) AS high_records,
    count(*) FILTER (is_late) AS late_records
FROM judged
GROUP BY ALL
