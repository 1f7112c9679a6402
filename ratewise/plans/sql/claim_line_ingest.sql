WITH claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT claim_number, nature_of_the_claim, policy_number, drivers_gender, drivers_relationship_with_insured, CASE WHEN (regexp_full_match(dob_of_driver, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(dob_of_driver, 4, 4) AS INTEGER) BETWEEN 1900 AND 2016) THEN dob_of_driver END AS dob_of_driver, marital_status_of_driver, CASE WHEN regexp_full_match(accident_date, '[0-9]{4}/(0[1-9]|1[0-2])') THEN accident_date END AS accident_date, accident_time, cause_of_loss, CASE WHEN isnan(paid_loss_amount) THEN NULL ELSE paid_loss_amount END AS paid_loss_amount, CASE WHEN isnan(paid_expenses_amount) THEN NULL ELSE paid_expenses_amount END AS paid_expenses_amount, CASE WHEN isnan(salvage_or_subrogation) THEN NULL ELSE salvage_or_subrogation END AS salvage_or_subrogation, coverage, vehicle_identifier, CASE WHEN isnan(at_fault) THEN NULL ELSE at_fault END AS at_fault, claim_status, CASE WHEN isnan(deductible) THEN NULL ELSE deductible END AS deductible, accident_area, number_of_claimants, reported_at, policy_number IN (SELECT policy_number FROM policy_lines) AS known_policy
FROM claim_rows
WHERE claim_number IS NOT NULL AND NOT regexp_full_match(claim_number, '[\t\n\x0B\f\r\x{85}\p{Z}]*') AND policy_number IS NOT NULL AND NOT regexp_full_match(policy_number, '[\t\n\x0B\f\r\x{85}\p{Z}]*')
