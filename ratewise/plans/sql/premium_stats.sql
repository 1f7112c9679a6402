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
SELECT policy_number, avg(premium) AS mean_premium, stddev_samp(premium) AS std_premium, quantile_cont(premium, 0.5) AS median_premium, sum(premium) AS sum_premium, min(premium) AS min_premium, max(premium) AS max_premium
FROM current_lines GROUP BY policy_number
