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
SELECT policy_number, avg(replacement_cost_of_insured_vehicle / nullif(premium, 0)) AS mean_repl_per_premium, stddev_samp(replacement_cost_of_insured_vehicle / nullif(premium, 0)) AS std_repl_per_premium, quantile_cont(replacement_cost_of_insured_vehicle / nullif(premium, 0), 0.5) AS median_repl_per_premium, sum(replacement_cost_of_insured_vehicle / nullif(premium, 0)) AS sum_repl_per_premium, min(replacement_cost_of_insured_vehicle / nullif(premium, 0)) AS min_repl_per_premium, max(replacement_cost_of_insured_vehicle / nullif(premium, 0)) AS max_repl_per_premium,
    avg(replacement_cost_of_insured_vehicle * premium) AS mean_repl_x_premium, stddev_samp(replacement_cost_of_insured_vehicle * premium) AS std_repl_x_premium, quantile_cont(replacement_cost_of_insured_vehicle * premium, 0.5) AS median_repl_x_premium, sum(replacement_cost_of_insured_vehicle * premium) AS sum_repl_x_premium, min(replacement_cost_of_insured_vehicle * premium) AS min_repl_x_premium, max(replacement_cost_of_insured_vehicle * premium) AS max_repl_x_premium,
    avg(engine_displacement_cc * premium) AS mean_engine_x_premium, stddev_samp(engine_displacement_cc * premium) AS std_engine_x_premium, quantile_cont(engine_displacement_cc * premium, 0.5) AS median_engine_x_premium, sum(engine_displacement_cc * premium) AS sum_engine_x_premium, min(engine_displacement_cc * premium) AS min_engine_x_premium, max(engine_displacement_cc * premium) AS max_engine_x_premium
FROM current_lines GROUP BY policy_number
