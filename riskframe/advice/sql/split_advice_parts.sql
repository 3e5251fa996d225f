WITH markers(section, kind, phrases) AS (
    VALUES
        ('Personnes exposées', 'move', 'reconversion conseillée|reconversion vers|piste possible'),
        ('Entreprises', 'human_role', 'à garder|humain'),
        ('Postes à préserver', 'ai_support', 'un assistant peut|ia')
),
matched AS (
    SELECT
        *,
        '(?is)^(.*?[^\pL\p{Nd}])(' || phrases || ')([^\pL\p{Nd}].*)$' AS pattern,
        {
            'before': regexp_extract(' ' || advice || ' ', pattern, 1),
            'marker': regexp_extract(' ' || advice || ' ', pattern, 2),
            'after': regexp_extract(' ' || advice || ' ', pattern, 3)
        } AS found
    FROM parse_recommendation_docs
    JOIN markers USING (section)
)
SELECT
    response_id, section, item_no, job_role,
    CASE WHEN found.marker <> '' THEN kind END AS kind,
    nullif(lower(found.marker), '') AS marker,
    nullif(regexp_replace(
        CASE WHEN found.marker <> '' THEN found.before ELSE advice END,
        '^[\pZ\t.,:]+|[\pZ\t.,:]+$', '', 'g'
    ), '') AS lead_text,
    nullif(regexp_replace(found.after, '^[\pZ\t.,:]+|[\pZ\t.,:]+$', '', 'g'), '') AS detail
FROM matched
