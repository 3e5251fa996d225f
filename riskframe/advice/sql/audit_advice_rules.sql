WITH supplied AS (
    SELECT DISTINCT request_id, lower(regexp_replace(
        unnest(list_concat(high_roles, low_roles)),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    )) AS role_key
    FROM model_requests
),
per_section AS (
    SELECT
        response_id,
        count(*) AS lines,
        count(*) FILTER (len(regexp_extract_all(job_role || ' ' || advice, '[^\pZ\t]+')) > 25)
            AS long,
        count(*) - count(DISTINCT lower(job_role)) AS repeated,
        count(*) FILTER (s.role_key IS NULL) AS unsupplied
    FROM document_advice a
    LEFT JOIN supplied s ON s.request_id = a.request_id AND s.role_key = lower(a.job_role)
    GROUP BY response_id, section
)
SELECT
    response_id,
    coalesce(sum(lines), 0)::BIGINT AS advice_lines,
    count(*) FILTER (lines > 5) AS overfull_sections,
    coalesce(sum(long), 0)::BIGINT AS long_lines,
    coalesce(sum(repeated), 0)::BIGINT AS repeated_roles,
    coalesce(sum(unsupplied), 0)::BIGINT AS unknown_roles,
    coalesce(regexp_matches(any_value(text), '#|\*\*|\||---'), false) AS has_markup,
    advice_lines > 0 AND NOT has_markup
        AND overfull_sections + long_lines + repeated_roles + unknown_roles = 0 AS compliant
FROM decoded_documents
LEFT JOIN per_section USING (response_id)
GROUP BY response_id
