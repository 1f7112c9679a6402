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
SELECT insurance_coverage, count(*) AS n_lines, count(*) / sum(count(*)) OVER () AS share FROM current_lines GROUP BY insurance_coverage
