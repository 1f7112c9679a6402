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
SELECT policy_number, avg(premium) FILTER (WHERE regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '車責') AS mean_premium_liability, sum(premium) FILTER (WHERE regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '車責') AS sum_premium_liability, avg(premium) FILTER (WHERE regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '車損') AS mean_premium_damage, sum(premium) FILTER (WHERE regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '車損') AS sum_premium_damage, avg(premium) FILTER (WHERE regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '竊盜') AS mean_premium_theft, sum(premium) FILTER (WHERE regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '竊盜') AS sum_premium_theft
FROM current_lines GROUP BY policy_number
