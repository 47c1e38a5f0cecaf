-- Every numeric score text, with its value as it is and as gold stores it.
SELECT score_text, try_cast(plain AS DOUBLE) AS exact_score, try_cast(plain AS DECIMAL(3, 1)) AS stored_score
FROM (
    SELECT DISTINCT score_text, trim(score_text, :white_space) AS plain
    FROM (SELECT unnest(entry ->> ['score', 'exploitability_score', 'impact_score']) AS score_text FROM json_entries))
WHERE regexp_full_match(plain, '[+-]?(\d+\.?\d*|\.\d+)')
