WITH current_lines AS (
    SELECT * EXCLUDE (stored, place)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY policy_number, insurance_coverage
            ORDER BY recorded_at DESC NULLS LAST, premium DESC NULLS LAST, stored
        ) AS place
        FROM (SELECT *, row_number() OVER () AS stored FROM policy_lines)
    ) WHERE place = 1
),
claim_rows AS (SELECT DISTINCT * FROM claim_lines),
fresh AS (
    SELECT policy_number FROM policy_lines WHERE recorded_at >= TIMESTAMP '2016-07-01'
    UNION SELECT policy_number FROM claim_lines WHERE reported_at >= TIMESTAMP '2016-07-01'
)
SELECT policy_number, coverages, premium_total, coalesce(claims, 0) AS claims, coalesce(paid_total, 0) AS paid_total,
    policy_number IN (SELECT policy_number FROM fresh) AS refreshed
FROM (SELECT policy_number, count(*) AS coverages, sum(premium) AS premium_total FROM current_lines GROUP BY policy_number)
LEFT JOIN (
    SELECT policy_number, count(DISTINCT claim_number) AS claims, sum(coalesce(paid_loss_amount, 0) + coalesce(paid_expenses_amount, 0)) AS paid_total
    FROM claim_rows GROUP BY policy_number
) USING (policy_number)
