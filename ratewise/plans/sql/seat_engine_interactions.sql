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
SELECT policy_number, q * e AS qpt_engine, q * r AS qpt_repl, q * (2016 - y) AS qpt_car_age, -r * (2016 - y) AS neg_repl_car_age
FROM (SELECT policy_number, arg_min(engine_displacement_cc, (recorded_at, engine_displacement_cc)) FILTER (WHERE engine_displacement_cc IS NOT NULL) AS e, arg_min(qpt, (recorded_at, qpt)) FILTER (WHERE qpt IS NOT NULL) AS q, arg_min(replacement_cost_of_insured_vehicle, (recorded_at, replacement_cost_of_insured_vehicle)) FILTER (WHERE replacement_cost_of_insured_vehicle IS NOT NULL) AS r, arg_min(manafactured_year_and_month, (recorded_at, manafactured_year_and_month)) FILTER (WHERE manafactured_year_and_month IS NOT NULL) AS y FROM current_lines GROUP BY policy_number)
