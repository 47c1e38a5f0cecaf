WITH years AS (SELECT year(published_date)::INTEGER AS cve_year, count(*) AS total_cves FROM dim_cve GROUP BY cve_year)
SELECT later.*, coalesce(earlier.total_cves, 0) AS previous_year_cves,
    coalesce(later.total_cves / earlier.total_cves - 1, 0) AS growth
FROM years later LEFT JOIN years earlier ON earlier.cve_year = later.cve_year - 1
