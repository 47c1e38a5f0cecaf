-- The metrics of every vector as a map.
SELECT cvss_version, cvss_vector, map(list(metric_key), list(metric_value)) AS metrics FROM vector_pieces GROUP BY ALL
