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
SELECT l.policy_number, l.insurance_coverage, count(c.policy_number) AS n_claim_rows, sum(c.deductible) AS sum_claim_deductible
FROM current_lines l LEFT JOIN claim_rows c ON c.policy_number = l.policy_number AND regexp_replace(c.coverage, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = regexp_replace(l.insurance_coverage, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')
GROUP BY l.policy_number, l.insurance_coverage
