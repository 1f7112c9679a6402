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
claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT coalesce(l.code, c.code) AS insurance_coverage, coalesce(policies, 0) AS policies, coalesce(premium, 0) AS premium, coalesce(claims, 0) AS claims,
    coalesce(paid, 0) AS paid, coalesce(recovered, 0) AS recovered,
    (coalesce(paid, 0) + coalesce(recovered, 0)) / nullif(coalesce(premium, 0), 0) AS loss_ratio
FROM (SELECT insurance_coverage AS code, count(DISTINCT policy_number) AS policies, sum(premium) AS premium FROM current_lines GROUP BY code HAVING code IS NOT NULL) l
FULL JOIN (
    SELECT coverage AS code, count(DISTINCT claim_number) AS claims, sum(coalesce(paid_loss_amount, 0) + coalesce(paid_expenses_amount, 0)) AS paid,
        sum(salvage_or_subrogation) AS recovered
    FROM claim_rows GROUP BY code HAVING code IS NOT NULL
) c ON l.code = c.code
UNION ALL
SELECT NULL AS insurance_coverage, coalesce(policies, 0) AS policies, coalesce(premium, 0) AS premium, coalesce(claims, 0) AS claims,
    coalesce(paid, 0) AS paid, coalesce(recovered, 0) AS recovered,
    (coalesce(paid, 0) + coalesce(recovered, 0)) / nullif(coalesce(premium, 0), 0) AS loss_ratio
FROM (SELECT count(DISTINCT policy_number) AS policies, sum(premium) AS premium FROM current_lines ) l
CROSS JOIN (
    SELECT count(DISTINCT claim_number) AS claims, sum(coalesce(paid_loss_amount, 0) + coalesce(paid_expenses_amount, 0)) AS paid,
        sum(salvage_or_subrogation) AS recovered
    FROM claim_rows 
) c
