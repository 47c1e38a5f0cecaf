-- The links and the distinct CVEs, vendors and products of each month and year since 2010, and of all.
SELECT period, count(*) AS link_count, count(DISTINCT cve_id) AS cves, count(DISTINCT vendor_id) AS vendors,
    count(DISTINCT product_id) AS products
FROM (
    SELECT *, unnest([strftime(published_date, '%Y-%m'), strftime(published_date, '%Y'), 'all']) AS period
    FROM links JOIN dim_cve USING (cve_id)
    WHERE year(published_date) >= 2010)
GROUP BY period
