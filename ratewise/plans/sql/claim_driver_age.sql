WITH claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT s.policy_number, f.* EXCLUDE (policy_number)
FROM renewal_spine s LEFT JOIN (SELECT policy_number, avg(a) AS mean_driver_age, min(a) AS min_driver_age, max(a) AS max_driver_age FROM (SELECT policy_number, CASE WHEN (regexp_full_match(dob_of_driver, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(dob_of_driver, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN 2016 - CAST(substr(dob_of_driver, 4, 4) AS INTEGER) END AS a FROM claim_rows) GROUP BY policy_number) f USING (policy_number)
