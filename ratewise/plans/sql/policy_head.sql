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
    arg_min(imported_or_domestic_car, (recorded_at, imported_or_domestic_car)) FILTER (WHERE imported_or_domestic_car IS NOT NULL) AS imported_or_domestic_car,
    arg_min(qpt, (recorded_at, qpt)) FILTER (WHERE qpt IS NOT NULL) AS qpt,
    arg_min(replacement_cost_of_insured_vehicle, (recorded_at, replacement_cost_of_insured_vehicle)) FILTER (WHERE replacement_cost_of_insured_vehicle IS NOT NULL) AS replacement_cost_of_insured_vehicle,
    arg_min(engine_displacement_cc, (recorded_at, engine_displacement_cc)) FILTER (WHERE engine_displacement_cc IS NOT NULL) AS engine_displacement_cc,
    arg_min(manafactured_year_and_month, (recorded_at, manafactured_year_and_month)) FILTER (WHERE manafactured_year_and_month IS NOT NULL) AS manafactured_year_and_month,
    arg_min(multiple_products, (recorded_at, multiple_products)) FILTER (WHERE multiple_products IS NOT NULL) AS multiple_products,
    arg_min(lia_class, (recorded_at, lia_class)) FILTER (WHERE lia_class IS NOT NULL) AS lia_class,
    arg_min(plia_acc, (recorded_at, plia_acc)) FILTER (WHERE plia_acc IS NOT NULL) AS plia_acc,
    arg_min(pdmg_acc, (recorded_at, pdmg_acc)) FILTER (WHERE pdmg_acc IS NOT NULL) AS pdmg_acc,
    arg_min(CASE WHEN NOT regexp_full_match(fassured, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN fassured END, (recorded_at, CASE WHEN NOT regexp_full_match(fassured, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN fassured END)) FILTER (WHERE CASE WHEN NOT regexp_full_match(fassured, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN fassured END IS NOT NULL) AS fassured,
    arg_min(CASE WHEN NOT regexp_full_match(fsex, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN fsex END, (recorded_at, CASE WHEN NOT regexp_full_match(fsex, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN fsex END)) FILTER (WHERE CASE WHEN NOT regexp_full_match(fsex, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN fsex END IS NOT NULL) AS fsex,
    arg_min(CASE WHEN NOT regexp_full_match(fmarriage, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN fmarriage END, (recorded_at, CASE WHEN NOT regexp_full_match(fmarriage, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN fmarriage END)) FILTER (WHERE CASE WHEN NOT regexp_full_match(fmarriage, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN fmarriage END IS NOT NULL) AS fmarriage,
    arg_min(CASE WHEN NOT regexp_full_match(cancellation, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN cancellation END, (recorded_at, CASE WHEN NOT regexp_full_match(cancellation, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN cancellation END)) FILTER (WHERE CASE WHEN NOT regexp_full_match(cancellation, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN cancellation END IS NOT NULL) AS cancellation,
    arg_min(fequipment1, (recorded_at, fequipment1)) FILTER (WHERE fequipment1 IS NOT NULL) AS fequipment1,
    arg_min(fequipment2, (recorded_at, fequipment2)) FILTER (WHERE fequipment2 IS NOT NULL) AS fequipment2,
    arg_min(fequipment3, (recorded_at, fequipment3)) FILTER (WHERE fequipment3 IS NOT NULL) AS fequipment3,
    arg_min(fequipment4, (recorded_at, fequipment4)) FILTER (WHERE fequipment4 IS NOT NULL) AS fequipment4,
    arg_min(fequipment5, (recorded_at, fequipment5)) FILTER (WHERE fequipment5 IS NOT NULL) AS fequipment5,
    arg_min(fequipment6, (recorded_at, fequipment6)) FILTER (WHERE fequipment6 IS NOT NULL) AS fequipment6,
    arg_min(fequipment9, (recorded_at, fequipment9)) FILTER (WHERE fequipment9 IS NOT NULL) AS fequipment9,
    arg_min(line_age, (recorded_at, line_age)) FILTER (WHERE line_age IS NOT NULL) AS age
FROM (SELECT *, CASE WHEN (regexp_full_match(ibirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(ibirth, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN 2016 - CAST(substr(ibirth, 4, 4) AS INTEGER) END AS line_age FROM current_lines) GROUP BY policy_number
