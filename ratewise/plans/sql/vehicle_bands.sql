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
SELECT policy_number, car_age,
    CASE WHEN car_age IS NULL OR car_age < 0 THEN NULL WHEN car_age = 0 THEN 'yr0' WHEN car_age = 1 THEN 'yr1' WHEN car_age = 2 THEN 'yr2' WHEN car_age = 3 THEN 'yr3' ELSE 'yr4+' END AS car_mgf_gp,
    CASE WHEN car_age IS NULL OR car_age < 0 THEN NULL WHEN car_age = 0 THEN 'yr0' WHEN car_age = 1 THEN 'yr1' WHEN car_age = 2 THEN 'yr2' ELSE 'yr3+' END AS car_age_gp,
    CASE WHEN q IS NULL THEN NULL WHEN q <= 2 THEN '1-2' WHEN q <= 3 THEN '3' WHEN q <= 9 THEN '4-9' ELSE '10+' END AS qpt_gp,
    CASE WHEN e IS NULL THEN NULL WHEN e < 1000 THEN '1-L' WHEN e <= 1400 THEN '1-1.4L' WHEN e <= 1800 THEN '1.4-1.8L' WHEN e <= 2000 THEN '1.8-2L'
         WHEN e <= 2500 THEN '2-2.5L' WHEN e <= 3000 THEN '2.5L-3L' WHEN e <= 4000 THEN '3-4L' ELSE '4+L' END AS ed_gp
FROM (SELECT *, 2016 - y AS car_age FROM (SELECT policy_number, arg_min(engine_displacement_cc, (recorded_at, engine_displacement_cc)) FILTER (WHERE engine_displacement_cc IS NOT NULL) AS e, arg_min(qpt, (recorded_at, qpt)) FILTER (WHERE qpt IS NOT NULL) AS q, arg_min(replacement_cost_of_insured_vehicle, (recorded_at, replacement_cost_of_insured_vehicle)) FILTER (WHERE replacement_cost_of_insured_vehicle IS NOT NULL) AS r, arg_min(manafactured_year_and_month, (recorded_at, manafactured_year_and_month)) FILTER (WHERE manafactured_year_and_month IS NOT NULL) AS y FROM current_lines GROUP BY policy_number))
