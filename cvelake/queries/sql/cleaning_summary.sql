SELECT *, round(10000 * final_rows / nullif(initial_rows, 0)) / 100 AS quality_pct
FROM (
    SELECT (SELECT count(*) FROM scraped_records) AS initial_rows,
        (SELECT count(*) - count(id) FROM identified_records) AS blank_ids,
        (SELECT count(id) - count(DISTINCT id) FROM identified_records) AS duplicate_rows,
        count(*) FILTER (NOT is_dated) AS invalid_dates,
        count(*) FILTER (is_dated AND NOT is_rated) AS without_cvss,
        count(*) FILTER (is_dated AND is_rated) AS final_rows
    FROM (SELECT *, published_at IS NOT NULL AND modified_at IS NOT NULL AS is_dated FROM assessed_records))
