SELECT calendar_date, year(calendar_date)::INTEGER AS calendar_year, month(calendar_date)::INTEGER AS month_num,
    monthname(calendar_date) AS month_name, 'Q' || quarter(calendar_date) AS quarter_name,
    strftime(calendar_date, '%Y-%m') AS year_month,
    (count(*) FILTER (dayofweek(calendar_date) = 0 OR dayofyear(calendar_date) = 1)
        OVER (PARTITION BY calendar_year ORDER BY calendar_date))::INTEGER AS week_num,
    day_cves, (sum(day_cves) OVER (PARTITION BY year_month ORDER BY calendar_date))::BIGINT AS month_to_date_cves
FROM (
    SELECT midnight::DATE AS calendar_date, count(cve_id) AS day_cves
    FROM generate_series(DATE '2010-01-01', DATE '2025-10-17', INTERVAL 1 DAY) calendar(midnight)
    LEFT JOIN scored ON published_date::DATE = midnight::DATE
    GROUP BY calendar_date)
