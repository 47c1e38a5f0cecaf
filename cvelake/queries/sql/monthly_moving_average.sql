SELECT *, total_cves - lag(total_cves) OVER (ORDER BY month_start) AS month_change,
    avg(total_cves) OVER (ORDER BY month_start ROWS 2 PRECEDING) AS moving_avg_3m,
    month_start >= DATE '2024-11-01' AS in_last_12_months
FROM (
    SELECT midnight::DATE AS month_start, count(cve_id) AS total_cves
    FROM generate_series(DATE '2010-01-01', DATE '2025-10-01', INTERVAL 1 MONTH) calendar(midnight)
    LEFT JOIN dim_cve ON date_trunc('month', published_date) = midnight
    GROUP BY month_start)
