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
SELECT policy_number, count(*) FILTER (WHERE regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '車責') AS n_liability, count(*) FILTER (WHERE regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '車損') AS n_damage, count(*) FILTER (WHERE regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '竊盜') AS n_theft, CASE WHEN count(*) FILTER (WHERE regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '車責') > 0 THEN 1 ELSE 0 END AS has_liability, CASE WHEN count(*) FILTER (WHERE regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '車損') > 0 THEN 1 ELSE 0 END AS has_damage, CASE WHEN count(*) FILTER (WHERE regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '竊盜') > 0 THEN 1 ELSE 0 END AS has_theft
FROM current_lines GROUP BY policy_number
