-- The last value of each key in every vector; version 4 keys are upper-cased.
SELECT cvss_version, cvss_vector, if(cvss_version = 'CVSS 4.0', upper(spelling), spelling) AS metric_key,
    arg_max(trim(substr(piece, strpos(piece, ':') + 1), :white_space), place) AS metric_value
FROM (
    SELECT *, trim(split_part(piece, ':', 1), :white_space) AS spelling
    FROM (
        SELECT *, unnest(split(cvss_vector, '/')) AS piece, generate_subscripts(split(cvss_vector, '/'), 1) AS place
        FROM (
            SELECT cvss_version, cvss_vector FROM cvss_facts
            UNION SELECT cvss_version, cvss_vector FROM valid_score_entries)))
WHERE contains(piece, ':')
GROUP BY ALL
