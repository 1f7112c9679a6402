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
SELECT policy_number, avg(coverage_deductible_if_applied) AS mean_deductible, stddev_samp(coverage_deductible_if_applied) AS std_deductible, quantile_cont(coverage_deductible_if_applied, 0.5) AS median_deductible, sum(coverage_deductible_if_applied) AS sum_deductible, min(coverage_deductible_if_applied) AS min_deductible, max(coverage_deductible_if_applied) AS max_deductible
FROM current_lines GROUP BY policy_number
