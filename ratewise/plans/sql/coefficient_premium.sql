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
SELECT policy_number,
    avg(lia_class * premium) AS mean_lia_class_premium, sum(lia_class * premium) AS sum_lia_class_premium,
    avg(plia_acc * premium) AS mean_plia_acc_premium, sum(plia_acc * premium) AS sum_plia_acc_premium,
    avg(pdmg_acc * premium) AS mean_pdmg_acc_premium, sum(pdmg_acc * premium) AS sum_pdmg_acc_premium,
    avg((pdmg_acc + plia_acc) * premium) AS mean_acc_premium, sum((pdmg_acc + plia_acc) * premium) AS sum_acc_premium,
    avg((lia_class + plia_acc) * premium) AS mean_lia_premium, sum((lia_class + plia_acc) * premium) AS sum_lia_premium,
    avg(plia_acc * lia_class * premium) AS mean_plia_lia_class_premium, sum(plia_acc * lia_class * premium) AS sum_plia_lia_class_premium,
    avg(pdmg_acc * lia_class * premium) AS mean_pdmg_lia_class_premium, sum(pdmg_acc * lia_class * premium) AS sum_pdmg_lia_class_premium,
    avg(pdmg_acc * plia_acc * premium) AS mean_pdmg_plia_premium, sum(pdmg_acc * plia_acc * premium) AS sum_pdmg_plia_premium,
    avg(pdmg_acc * plia_acc * lia_class * premium) AS mean_pdmg_plia_lia_class_premium, sum(pdmg_acc * plia_acc * lia_class * premium) AS sum_pdmg_plia_lia_class_premium,
    avg(engine_displacement_cc * pdmg_acc * premium) AS mean_engine_pdmg_premium, sum(engine_displacement_cc * pdmg_acc * premium) AS sum_engine_pdmg_premium,
    avg(engine_displacement_cc * plia_acc * premium) AS mean_engine_plia_premium, sum(engine_displacement_cc * plia_acc * premium) AS sum_engine_plia_premium,
    avg(engine_displacement_cc * lia_class * premium) AS mean_engine_lia_class_premium, sum(engine_displacement_cc * lia_class * premium) AS sum_engine_lia_class_premium
FROM current_lines GROUP BY policy_number
