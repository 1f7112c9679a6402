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
    CASE WHEN regexp_replace(fsex, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') IN ('1', '2') THEN regexp_replace(fsex, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') ELSE '1' END AS sex_gp,
    CASE WHEN age IS NULL THEN 'bt3060' WHEN age < 20 THEN 'le20' WHEN age < 25 THEN 'bt2025' WHEN age < 30 THEN 'bt2530'
         WHEN age < 60 THEN 'bt3060' WHEN age < 70 THEN 'bt6070' ELSE 'mr70' END AS iage_gp
FROM (SELECT *, CASE WHEN (regexp_full_match(ibirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(ibirth, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN 2016 - CAST(substr(ibirth, 4, 4) AS INTEGER) END AS age FROM (SELECT policy_number, arg_min(ibirth, (recorded_at, ibirth)) FILTER (WHERE ibirth IS NOT NULL) AS ibirth, arg_min(dbirth, (recorded_at, dbirth)) FILTER (WHERE dbirth IS NOT NULL) AS dbirth, arg_min(fsex, (recorded_at, fsex)) FILTER (WHERE fsex IS NOT NULL) AS fsex FROM current_lines GROUP BY policy_number))
