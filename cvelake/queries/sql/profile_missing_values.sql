SELECT *, round(10000 * missing_rows / (SELECT count(*) FROM cve_details)) / 100 AS missing_pct
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM cve_details)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_rows)
WHERE missing_rows > 0
