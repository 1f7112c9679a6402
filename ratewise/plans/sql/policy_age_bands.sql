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
SELECT policy_number, age, d_age, CASE WHEN age < 20 THEN 0 WHEN age < 25 THEN 1 WHEN age < 30 THEN 2 WHEN age < 60 THEN 3 WHEN age < 70 THEN 4 WHEN age >= 70 THEN 5 END AS age_class, CASE WHEN d_age < 20 THEN 0 WHEN d_age < 25 THEN 1 WHEN d_age < 30 THEN 2 WHEN d_age < 60 THEN 3 WHEN d_age < 70 THEN 4 WHEN d_age >= 70 THEN 5 END AS d_age_class,
    coalesce(CASE WHEN (regexp_full_match(ibirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(ibirth, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN CAST(substr(ibirth, 1, 2) AS INTEGER) END, 0) AS ibirth_month, coalesce(CASE WHEN (regexp_full_match(dbirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(dbirth, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN CAST(substr(dbirth, 1, 2) AS INTEGER) END, 0) AS dbirth_month, d_age - age AS d_age_minus_age
FROM (SELECT *, CASE WHEN (regexp_full_match(ibirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(ibirth, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN 2016 - CAST(substr(ibirth, 4, 4) AS INTEGER) END AS age, CASE WHEN (regexp_full_match(dbirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(dbirth, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN 2016 - CAST(substr(dbirth, 4, 4) AS INTEGER) END AS d_age FROM (SELECT policy_number, arg_min(ibirth, (recorded_at, ibirth)) FILTER (WHERE ibirth IS NOT NULL) AS ibirth, arg_min(dbirth, (recorded_at, dbirth)) FILTER (WHERE dbirth IS NOT NULL) AS dbirth, arg_min(fsex, (recorded_at, fsex)) FILTER (WHERE fsex IS NOT NULL) AS fsex FROM current_lines GROUP BY policy_number))
