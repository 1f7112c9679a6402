WITH versions AS (
    SELECT policy_number, insurance_coverage, recorded_at AS valid_from, max(premium) AS premium FROM policy_lines GROUP BY ALL
)
SELECT policy_number, insurance_coverage, row_number() OVER w AS version, premium, premium - lag(premium) OVER w AS premium_change,
    valid_from, lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY policy_number, insurance_coverage ORDER BY valid_from)
