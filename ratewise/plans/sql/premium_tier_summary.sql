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
held AS (
    SELECT policy_number, regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS coverage_group, sum(premium) AS premium
    FROM current_lines GROUP BY ALL
),
tiers AS (
    SELECT coverage_group, next_premium, ntile(10) OVER (PARTITION BY coverage_group ORDER BY premium NULLS FIRST, policy_number) AS premium_decile
    FROM held JOIN renewal_spine USING (policy_number)
    WHERE split = 'train' AND next_premium IS NOT NULL
)
SELECT coverage_group, premium_decile, count(*) AS policies, count(*) FILTER (WHERE next_premium > 500) AS renewals, avg(next_premium) AS mean_next_premium
FROM tiers GROUP BY ALL
