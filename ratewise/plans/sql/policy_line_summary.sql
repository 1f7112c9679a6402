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
SELECT 'engine_displacement_cc' AS column_name, count(engine_displacement_cc) AS n, avg(engine_displacement_cc) AS mean, stddev_samp(engine_displacement_cc) AS stddev, CAST(min(engine_displacement_cc) AS DOUBLE) AS min, CAST(max(engine_displacement_cc) AS DOUBLE) AS max FROM current_lines
UNION ALL
SELECT 'qpt' AS column_name, count(qpt) AS n, avg(qpt) AS mean, stddev_samp(qpt) AS stddev, CAST(min(qpt) AS DOUBLE) AS min, CAST(max(qpt) AS DOUBLE) AS max FROM current_lines
UNION ALL
SELECT 'insured_amount1' AS column_name, count(insured_amount1) AS n, avg(insured_amount1) AS mean, stddev_samp(insured_amount1) AS stddev, CAST(min(insured_amount1) AS DOUBLE) AS min, CAST(max(insured_amount1) AS DOUBLE) AS max FROM current_lines
UNION ALL
SELECT 'insured_amount2' AS column_name, count(insured_amount2) AS n, avg(insured_amount2) AS mean, stddev_samp(insured_amount2) AS stddev, CAST(min(insured_amount2) AS DOUBLE) AS min, CAST(max(insured_amount2) AS DOUBLE) AS max FROM current_lines
UNION ALL
SELECT 'insured_amount3' AS column_name, count(insured_amount3) AS n, avg(insured_amount3) AS mean, stddev_samp(insured_amount3) AS stddev, CAST(min(insured_amount3) AS DOUBLE) AS min, CAST(max(insured_amount3) AS DOUBLE) AS max FROM current_lines
UNION ALL
SELECT 'coverage_deductible_if_applied' AS column_name, count(coverage_deductible_if_applied) AS n, avg(coverage_deductible_if_applied) AS mean, stddev_samp(coverage_deductible_if_applied) AS stddev, CAST(min(coverage_deductible_if_applied) AS DOUBLE) AS min, CAST(max(coverage_deductible_if_applied) AS DOUBLE) AS max FROM current_lines
UNION ALL
SELECT 'premium' AS column_name, count(premium) AS n, avg(premium) AS mean, stddev_samp(premium) AS stddev, CAST(min(premium) AS DOUBLE) AS min, CAST(max(premium) AS DOUBLE) AS max FROM current_lines
UNION ALL
SELECT 'replacement_cost_of_insured_vehicle' AS column_name, count(replacement_cost_of_insured_vehicle) AS n, avg(replacement_cost_of_insured_vehicle) AS mean, stddev_samp(replacement_cost_of_insured_vehicle) AS stddev, CAST(min(replacement_cost_of_insured_vehicle) AS DOUBLE) AS min, CAST(max(replacement_cost_of_insured_vehicle) AS DOUBLE) AS max FROM current_lines
UNION ALL
SELECT 'lia_class' AS column_name, count(lia_class) AS n, avg(lia_class) AS mean, stddev_samp(lia_class) AS stddev, CAST(min(lia_class) AS DOUBLE) AS min, CAST(max(lia_class) AS DOUBLE) AS max FROM current_lines
UNION ALL
SELECT 'plia_acc' AS column_name, count(plia_acc) AS n, avg(plia_acc) AS mean, stddev_samp(plia_acc) AS stddev, CAST(min(plia_acc) AS DOUBLE) AS min, CAST(max(plia_acc) AS DOUBLE) AS max FROM current_lines
UNION ALL
SELECT 'pdmg_acc' AS column_name, count(pdmg_acc) AS n, avg(pdmg_acc) AS mean, stddev_samp(pdmg_acc) AS stddev, CAST(min(pdmg_acc) AS DOUBLE) AS min, CAST(max(pdmg_acc) AS DOUBLE) AS max FROM current_lines
UNION ALL
SELECT 'multiple_products' AS column_name, count(multiple_products) AS n, avg(multiple_products) AS mean, stddev_samp(multiple_products) AS stddev, CAST(min(multiple_products) AS DOUBLE) AS min, CAST(max(multiple_products) AS DOUBLE) AS max FROM current_lines
UNION ALL
SELECT 'manafactured_year_and_month' AS column_name, count(manafactured_year_and_month) AS n, avg(manafactured_year_and_month) AS mean, stddev_samp(manafactured_year_and_month) AS stddev, CAST(min(manafactured_year_and_month) AS DOUBLE) AS min, CAST(max(manafactured_year_and_month) AS DOUBLE) AS max FROM current_lines
