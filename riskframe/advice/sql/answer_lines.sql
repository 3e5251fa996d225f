-- Every non-empty line of those texts, with the section of the latest header.
WITH split AS (
    SELECT origin, origin_id, request_id, list_filter([
        regexp_replace(piece, '^[\pZ\t]+|[\pZ\t]+$', '', 'g')
        FOR piece IN regexp_split_to_array(cleaned_text, '[\n-\r\x85\x{2028}\x{2029}]')
    ], lambda piece: piece <> '') AS lines
    FROM answer_texts
),
tested AS (
    SELECT * EXCLUDE (lines), CASE
        WHEN regexp_matches(lower(line), '^1\.|personnes exposées') THEN 'Personnes exposées'
        WHEN regexp_matches(lower(line), '^2\.|entreprises') THEN 'Entreprises'
        WHEN regexp_matches(lower(line), '^3\.|postes à préserver|postes a preserver')
            THEN 'Postes à préserver'
    END AS opens
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM split)
)
SELECT
    *,
    last_value(opens IGNORE NULLS) OVER (PARTITION BY origin, origin_id ORDER BY line_no)
        AS section,
    CASE
        WHEN opens IS NOT NULL THEN 'header'
        WHEN section IS NULL THEN 'preamble'
        WHEN contains(line, ':') THEN 'advice'
        ELSE 'other'
    END AS kind
FROM tested
