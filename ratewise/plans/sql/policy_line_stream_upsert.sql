WITH current_lines AS (
    SELECT * EXCLUDE (place)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY policy_number, insurance_coverage
            ORDER BY recorded_at DESC NULLS LAST, premium DESC NULLS LAST, line
        ) AS place
        FROM policy_lines AS line
    ) WHERE place = 1
)
SELECT * FROM current_lines WHERE policy_number IS NOT NULL AND insurance_coverage IS NOT NULL
