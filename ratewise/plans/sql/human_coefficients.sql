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
SELECT b.policy_number, t.third AS third_human_coefficient, t.human AS human_coefficient
FROM (SELECT policy_number, regexp_replace(fsex, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS sex, CASE WHEN CASE WHEN (regexp_full_match(ibirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(ibirth, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN 2016 - CAST(substr(ibirth, 4, 4) AS INTEGER) END < 20 THEN 0 WHEN CASE WHEN (regexp_full_match(ibirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(ibirth, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN 2016 - CAST(substr(ibirth, 4, 4) AS INTEGER) END < 25 THEN 1 WHEN CASE WHEN (regexp_full_match(ibirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(ibirth, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN 2016 - CAST(substr(ibirth, 4, 4) AS INTEGER) END < 30 THEN 2 WHEN CASE WHEN (regexp_full_match(ibirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(ibirth, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN 2016 - CAST(substr(ibirth, 4, 4) AS INTEGER) END < 60 THEN 3 WHEN CASE WHEN (regexp_full_match(ibirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(ibirth, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN 2016 - CAST(substr(ibirth, 4, 4) AS INTEGER) END < 70 THEN 4 WHEN CASE WHEN (regexp_full_match(ibirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(ibirth, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN 2016 - CAST(substr(ibirth, 4, 4) AS INTEGER) END >= 70 THEN 5 END AS cls FROM (SELECT policy_number, arg_min(ibirth, (recorded_at, ibirth)) FILTER (WHERE ibirth IS NOT NULL) AS ibirth, arg_min(dbirth, (recorded_at, dbirth)) FILTER (WHERE dbirth IS NOT NULL) AS dbirth, arg_min(fsex, (recorded_at, fsex)) FILTER (WHERE fsex IS NOT NULL) AS fsex FROM current_lines GROUP BY policy_number)) b
LEFT JOIN (VALUES
    ('1', 0, 1.89, 2.5), ('1', 1, 1.74, 2.3), ('1', 2, 1.15, 1.47), ('1', 3, 1.0, 1.0), ('1', 4, 1.07, 1.05), ('1', 5, 1.07, 1.05),
    ('2', 0, 1.7, 1.66), ('2', 1, 1.57, 1.53), ('2', 2, 1.04, 1.06), ('2', 3, 0.9, 0.92), ('2', 4, 0.96, 0.79), ('2', 5, 0.96, 0.79)
) t(sex, cls, third, human) ON b.sex = t.sex AND b.cls = t.cls
