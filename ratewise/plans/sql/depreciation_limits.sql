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
SELECT policy_number, 0.10 * r AS repl_10pct, 0.05 * r AS repl_5pct, 0.02 * r AS repl_2pct
FROM (SELECT policy_number, arg_min(replacement_cost_of_insured_vehicle, (recorded_at, replacement_cost_of_insured_vehicle)) FILTER (WHERE replacement_cost_of_insured_vehicle IS NOT NULL) AS r FROM current_lines GROUP BY policy_number)
