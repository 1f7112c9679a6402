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
grouped AS (SELECT *, regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS g FROM current_lines)
SELECT policy_number,
    avg(insured_amount1 + insured_amount2 + insured_amount3) FILTER (WHERE g = '車責') AS mean_insured_amount_total_liability,
    sum(insured_amount1 + insured_amount2 + insured_amount3) FILTER (WHERE g = '車責') AS sum_insured_amount_total_liability,
    avg(insured_amount1 + insured_amount2 + insured_amount3) FILTER (WHERE g = '車損') AS mean_insured_amount_total_damage,
    sum(insured_amount1 + insured_amount2 + insured_amount3) FILTER (WHERE g = '車損') AS sum_insured_amount_total_damage,
    avg(insured_amount1 + insured_amount2 + insured_amount3) FILTER (WHERE g = '竊盜') AS mean_insured_amount_total_theft,
    sum(insured_amount1 + insured_amount2 + insured_amount3) FILTER (WHERE g = '竊盜') AS sum_insured_amount_total_theft,
    avg(insured_amount1) FILTER (WHERE g = '車責') AS mean_insured_amount1_liability,
    sum(insured_amount1) FILTER (WHERE g = '車責') AS sum_insured_amount1_liability,
    avg(insured_amount1) FILTER (WHERE g = '車損') AS mean_insured_amount1_damage,
    sum(insured_amount1) FILTER (WHERE g = '車損') AS sum_insured_amount1_damage,
    avg(insured_amount1) FILTER (WHERE g = '竊盜') AS mean_insured_amount1_theft,
    sum(insured_amount1) FILTER (WHERE g = '竊盜') AS sum_insured_amount1_theft,
    avg(insured_amount2) FILTER (WHERE g = '車責') AS mean_insured_amount2_liability,
    sum(insured_amount2) FILTER (WHERE g = '車責') AS sum_insured_amount2_liability,
    avg(insured_amount2) FILTER (WHERE g = '車損') AS mean_insured_amount2_damage,
    sum(insured_amount2) FILTER (WHERE g = '車損') AS sum_insured_amount2_damage,
    avg(insured_amount2) FILTER (WHERE g = '竊盜') AS mean_insured_amount2_theft,
    sum(insured_amount2) FILTER (WHERE g = '竊盜') AS sum_insured_amount2_theft,
    avg(insured_amount3) FILTER (WHERE g = '車責') AS mean_insured_amount3_liability,
    sum(insured_amount3) FILTER (WHERE g = '車責') AS sum_insured_amount3_liability,
    avg(insured_amount3) FILTER (WHERE g = '車損') AS mean_insured_amount3_damage,
    sum(insured_amount3) FILTER (WHERE g = '車損') AS sum_insured_amount3_damage,
    avg(insured_amount3) FILTER (WHERE g = '竊盜') AS mean_insured_amount3_theft,
    sum(insured_amount3) FILTER (WHERE g = '竊盜') AS sum_insured_amount3_theft,
    avg(coverage_deductible_if_applied) FILTER (WHERE g = '車責') AS mean_deductible_liability,
    sum(coverage_deductible_if_applied) FILTER (WHERE g = '車責') AS sum_deductible_liability,
    avg(coverage_deductible_if_applied) FILTER (WHERE g = '車損') AS mean_deductible_damage,
    sum(coverage_deductible_if_applied) FILTER (WHERE g = '車損') AS sum_deductible_damage,
    avg(coverage_deductible_if_applied) FILTER (WHERE g = '竊盜') AS mean_deductible_theft,
    sum(coverage_deductible_if_applied) FILTER (WHERE g = '竊盜') AS sum_deductible_theft
FROM grouped GROUP BY policy_number
