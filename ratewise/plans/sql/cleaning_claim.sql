WITH claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT *, CASE WHEN (regexp_full_match(dob_of_driver, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(dob_of_driver, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN CAST(substr(dob_of_driver, 4, 4) AS INTEGER) END AS birth_year, CASE WHEN (regexp_full_match(dob_of_driver, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(dob_of_driver, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN CAST(substr(dob_of_driver, 1, 2) AS INTEGER) END AS birth_month, CASE WHEN regexp_full_match(accident_date, '[0-9]{4}/(0[1-9]|1[0-2])') THEN CAST(substr(accident_date, 1, 4) AS INTEGER) END AS accident_year, CASE WHEN regexp_full_match(accident_date, '[0-9]{4}/(0[1-9]|1[0-2])') THEN CAST(substr(accident_date, 6, 2) AS INTEGER) END AS accident_month,
    (CASE WHEN regexp_full_match(accident_date, '[0-9]{4}/(0[1-9]|1[0-2])') THEN CAST(substr(accident_date, 1, 4) AS INTEGER) END) - (CASE WHEN (regexp_full_match(dob_of_driver, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(dob_of_driver, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN CAST(substr(dob_of_driver, 4, 4) AS INTEGER) END) AS driver_age_at_accident, paid_loss_amount + paid_expenses_amount AS paid_total
FROM claim_rows
