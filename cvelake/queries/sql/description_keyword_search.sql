SELECT search_text, cve_id, title,
    len([word FOR word IN words IF word IN split(search_text, ' ')])::INTEGER AS hit_count
FROM (
    SELECT cve_id, title, regexp_split_to_array(lower(description), '[^a-z0-9]+') AS words,
        unnest(['heap overflow', 'sql injection', 'session fixation', 'kernel memory']) AS search_text
    FROM cve_details)
WHERE list_has_all(words, split(search_text, ' '))
