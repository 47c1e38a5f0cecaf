-- Every occurrence of a word or word pair in each distinct title.
SELECT title, unnest(words || [words[i] || '_' || words[i + 1] FOR i IN range(1, len(words))]) AS token
FROM (
    SELECT title, [word FOR word IN regexp_split_to_array(lowered, '[^a-z0-9]') IF len(word) > 1 AND word NOT IN (
        'the', 'a', 'an', 'and', 'or', 'of', 'to', 'in', 'for', 'on', 'with', 'by', 'via', 'from', 'at', 'as', 'is',
        'are', 'be', 'was', 'were', 'this', 'that', 'these', 'those', 'vulnerability', 'vulnerabilities', 'issue',
        'bug', 'attack', 'remote', 'local', 'privilege', 'escalation', 'denial', 'service', 'dos', 'code',
        'execution', 'rce', 'information', 'disclosure', 'leak', 'overflow', 'buffer', 'command', 'injection',
        'authentication', 'bypass', 'default', 'config', 'configuration', 'file', 'read', 'write', 'arbitrary',
        'server', 'client', 'kernel')] AS words
    FROM (
        -- Unicode lower-cases the dotted capital I to two characters; DuckDB's `lower` drops the dot.
        SELECT title, lower(replace(title, chr(304), 'i' || chr(775))) AS lowered
        FROM (SELECT title FROM scraped_records UNION SELECT title FROM cve_cleaned)))
