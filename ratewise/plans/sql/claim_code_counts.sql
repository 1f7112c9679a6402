WITH claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT policy_number, category, value, count(*) AS n_rows
FROM (
    SELECT policy_number, 'coverage' AS category, coverage AS value FROM claim_rows
    UNION ALL SELECT policy_number, 'accident_area', accident_area FROM claim_rows
    UNION ALL SELECT policy_number, 'cause_of_loss', cause_of_loss FROM claim_rows
)
WHERE value IS NOT NULL AND policy_number IN (SELECT policy_number FROM renewal_spine)
GROUP BY ALL
