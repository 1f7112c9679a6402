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
SELECT policy_number, sum(v) AS premium_sum, max(v) AS premium_max, min(v) AS premium_min,
    quantile_cont(v, 0.25) AS premium_q1, quantile_cont(v, 0.5) AS premium_q2, quantile_cont(v, 0.75) AS premium_q3,
    quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS premium_iqr,
    CASE WHEN count(v) = 1 THEN 0.0 ELSE stddev_samp(v) END AS premium_sd, avg(v) AS premium_mean, count(*) AS premium_n
FROM (SELECT policy_number, CASE WHEN insured_amount3 = 0 THEN 0.0 ELSE premium END AS v FROM current_lines)
GROUP BY policy_number
