WITH current_lines AS (
    SELECT * EXCLUDE (stored, place)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY policy_number, insurance_coverage
            ORDER BY recorded_at DESC NULLS LAST, premium DESC NULLS LAST, stored
        ) AS place
        FROM (SELECT *, row_number() OVER () AS stored FROM policy_lines)
    ) WHERE place = 1
)
SELECT policy_number, has_prior, 1 - has_prior AS is_new FROM (
    SELECT policy_number, CASE WHEN count(*) FILTER (WHERE prior_policy_number IS NOT NULL AND NOT regexp_full_match(prior_policy_number, '[\t\n\x0B\f\r\x{85}\p{Z}]*')) > 0 THEN 1 ELSE 0 END AS has_prior
    FROM current_lines GROUP BY policy_number)
