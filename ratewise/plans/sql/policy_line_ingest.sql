WITH current_lines AS (
    SELECT * EXCLUDE (place)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY policy_number, insurance_coverage
            ORDER BY recorded_at DESC NULLS LAST, premium DESC NULLS LAST, line
        ) AS place
        FROM (SELECT policy_number, insured_id, prior_policy_number, CASE WHEN regexp_full_match(cancellation, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN NULL ELSE cancellation END AS cancellation, vehicle_identifier, vehicle_make_and_model1, vehicle_make_and_model2, manafactured_year_and_month, CASE WHEN isnan(engine_displacement_cc) THEN NULL ELSE engine_displacement_cc END AS engine_displacement_cc, imported_or_domestic_car, coding_of_vehicle_branding_type, CASE WHEN isnan(qpt) THEN NULL ELSE qpt END AS qpt, fpt, main_insurance_coverage_group, insurance_coverage, CASE WHEN isnan(insured_amount1) THEN NULL ELSE insured_amount1 END AS insured_amount1, CASE WHEN isnan(insured_amount2) THEN NULL ELSE insured_amount2 END AS insured_amount2, CASE WHEN isnan(insured_amount3) THEN NULL ELSE insured_amount3 END AS insured_amount3, CASE WHEN isnan(coverage_deductible_if_applied) THEN NULL ELSE coverage_deductible_if_applied END AS coverage_deductible_if_applied, CASE WHEN isnan(premium) THEN NULL ELSE premium END AS premium, CASE WHEN isnan(replacement_cost_of_insured_vehicle) THEN NULL ELSE replacement_cost_of_insured_vehicle END AS replacement_cost_of_insured_vehicle, distribution_channel, multiple_products, CASE WHEN isnan(lia_class) THEN NULL ELSE lia_class END AS lia_class, CASE WHEN isnan(plia_acc) THEN NULL ELSE plia_acc END AS plia_acc, CASE WHEN isnan(pdmg_acc) THEN NULL ELSE pdmg_acc END AS pdmg_acc, fassured, CASE WHEN (regexp_full_match(ibirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(ibirth, 4, 4) AS INTEGER) BETWEEN 1900 AND 2016) THEN ibirth END AS ibirth, CASE WHEN (regexp_full_match(dbirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(dbirth, 4, 4) AS INTEGER) BETWEEN 1900 AND 2016) THEN dbirth END AS dbirth, CASE WHEN regexp_full_match(fsex, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN NULL ELSE fsex END AS fsex, CASE WHEN regexp_full_match(fmarriage, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN NULL ELSE fmarriage END AS fmarriage, aassured_zip, iply_area, fequipment1, fequipment2, fequipment3, fequipment4, fequipment5, fequipment6, fequipment9, CASE WHEN regexp_full_match(nequipment9, '[\t\n\x0B\f\r\x{85}\p{Z}]*') THEN NULL ELSE nequipment9 END AS nequipment9, recorded_at FROM policy_lines WHERE policy_number IS NOT NULL AND NOT regexp_full_match(policy_number, '[\t\n\x0B\f\r\x{85}\p{Z}]*') AND insurance_coverage IS NOT NULL AND NOT regexp_full_match(insurance_coverage, '[\t\n\x0B\f\r\x{85}\p{Z}]*')) AS line
    ) WHERE place = 1
)
SELECT * FROM current_lines
