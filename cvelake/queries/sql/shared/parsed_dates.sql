-- Every date text of the raw tables, with its timestamp or null.
SELECT date_text, CASE
    WHEN regexp_full_match(plain, '\d{4}-\d\d-\d\d([t ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
        THEN try_cast(upper(plain) AS TIMESTAMP)
    WHEN regexp_full_match(plain, '[a-z]+\.? \d\d?, \d{4}(, (noon|midnight|\d\d?(:\d\d)? [ap]\.?m\.?))?')
        THEN try_strptime(
            plain.replace('.', '').replace('sept ', 'sep ').replace('noon', '12 pm').replace('midnight', '12 am'),
            ['%b %d, %Y', '%b %d, %Y, %I %p', '%b %d, %Y, %I:%M %p',
            '%B %d, %Y', '%B %d, %Y, %I %p', '%B %d, %Y, %I:%M %p'])
    END AS parsed_at
FROM (
    SELECT DISTINCT date_text, lower(trim(date_text, :white_space)) AS plain
    FROM (
        SELECT unnest([published_date, last_modified]) AS date_text FROM cve_details
        UNION ALL SELECT unnest([published_date, last_modified]) FROM scraped_records))
