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
SELECT distribution_channel,
    count(*) AS n_rows,
    count(DISTINCT policy_number) AS n_policies,
    count(DISTINCT insured_id) AS n_insured,
    coalesce(avg(premium), 0) AS mean_premium,
    coalesce(stddev_samp(premium), 0) AS std_premium,
    coalesce(quantile_cont(premium, 0.5), 0) AS median_premium,
    coalesce(sum(premium), 0) AS sum_premium,
    coalesce(min(premium), 0) AS min_premium,
    coalesce(max(premium), 0) AS max_premium,
    coalesce(avg(replacement_cost_of_insured_vehicle), 0) AS mean_repl,
    coalesce(stddev_samp(replacement_cost_of_insured_vehicle), 0) AS std_repl,
    coalesce(quantile_cont(replacement_cost_of_insured_vehicle, 0.5), 0) AS median_repl,
    coalesce(sum(replacement_cost_of_insured_vehicle), 0) AS sum_repl,
    coalesce(min(replacement_cost_of_insured_vehicle), 0) AS min_repl,
    coalesce(max(replacement_cost_of_insured_vehicle), 0) AS max_repl,
    coalesce(avg(engine_displacement_cc), 0) AS mean_engine,
    coalesce(stddev_samp(engine_displacement_cc), 0) AS std_engine,
    coalesce(quantile_cont(engine_displacement_cc, 0.5), 0) AS median_engine,
    coalesce(sum(engine_displacement_cc), 0) AS sum_engine,
    coalesce(min(engine_displacement_cc), 0) AS min_engine,
    coalesce(max(engine_displacement_cc), 0) AS max_engine,
    coalesce(avg(insured_amount1), 0) AS mean_amount1,
    coalesce(stddev_samp(insured_amount1), 0) AS std_amount1,
    coalesce(quantile_cont(insured_amount1, 0.5), 0) AS median_amount1,
    coalesce(sum(insured_amount1), 0) AS sum_amount1,
    coalesce(min(insured_amount1), 0) AS min_amount1,
    coalesce(max(insured_amount1), 0) AS max_amount1,
    coalesce(avg(insured_amount2), 0) AS mean_amount2,
    coalesce(stddev_samp(insured_amount2), 0) AS std_amount2,
    coalesce(quantile_cont(insured_amount2, 0.5), 0) AS median_amount2,
    coalesce(sum(insured_amount2), 0) AS sum_amount2,
    coalesce(min(insured_amount2), 0) AS min_amount2,
    coalesce(max(insured_amount2), 0) AS max_amount2,
    coalesce(avg(insured_amount3), 0) AS mean_amount3,
    coalesce(stddev_samp(insured_amount3), 0) AS std_amount3,
    coalesce(quantile_cont(insured_amount3, 0.5), 0) AS median_amount3,
    coalesce(sum(insured_amount3), 0) AS sum_amount3,
    coalesce(min(insured_amount3), 0) AS min_amount3,
    coalesce(max(insured_amount3), 0) AS max_amount3
FROM current_lines WHERE distribution_channel IS NOT NULL GROUP BY distribution_channel
