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
SELECT policy_number, avg(insured_amount1) AS mean_amount1, stddev_samp(insured_amount1) AS std_amount1, quantile_cont(insured_amount1, 0.5) AS median_amount1, sum(insured_amount1) AS sum_amount1, min(insured_amount1) AS min_amount1, max(insured_amount1) AS max_amount1, avg(insured_amount2) AS mean_amount2, stddev_samp(insured_amount2) AS std_amount2, quantile_cont(insured_amount2, 0.5) AS median_amount2, sum(insured_amount2) AS sum_amount2, min(insured_amount2) AS min_amount2, max(insured_amount2) AS max_amount2, avg(insured_amount3) AS mean_amount3, stddev_samp(insured_amount3) AS std_amount3, quantile_cont(insured_amount3, 0.5) AS median_amount3, sum(insured_amount3) AS sum_amount3, min(insured_amount3) AS min_amount3, max(insured_amount3) AS max_amount3, avg(insured_amount1 + insured_amount2 + insured_amount3) AS mean_amount_total, sum(insured_amount1 + insured_amount2 + insured_amount3) AS sum_amount_total
FROM current_lines GROUP BY policy_number
