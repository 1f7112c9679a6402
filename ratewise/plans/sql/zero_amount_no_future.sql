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
SELECT policy_number, count(*) FILTER (WHERE insured_amount1 + insured_amount2 + insured_amount3 = 0) AS n_zero_amount,
    CASE WHEN count(*) FILTER (WHERE insured_amount1 + insured_amount2 + insured_amount3 = 0) = count(*) THEN 1 ELSE 0 END AS no_future
FROM current_lines GROUP BY policy_number
