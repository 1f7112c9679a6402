WITH current_lines AS (
    SELECT * EXCLUDE (stored, place)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY policy_number, insurance_coverage
            ORDER BY recorded_at DESC NULLS LAST, premium DESC NULLS LAST, stored
        ) AS place
        FROM (SELECT *, row_number() OVER () AS stored FROM policy_lines)
    ) WHERE place = 1
),
trimmed AS (
    SELECT *, coalesce(regexp_replace(fsex, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS sex, coalesce(regexp_replace(fmarriage, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS marriage,
        coalesce(regexp_replace(cancellation, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '') AS cancelled, regexp_replace(fassured, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS insured
    FROM current_lines
)
SELECT * EXCLUDE (sex, marriage, cancelled, insured),
    CASE sex WHEN '' THEN 0 WHEN '1' THEN 1 WHEN '2' THEN 2 END AS sex_code,
    CASE marriage WHEN '' THEN 0 WHEN '1' THEN 1 WHEN '2' THEN 2 END AS marriage_code,
    CASE cancelled WHEN '' THEN 1 WHEN 'Y' THEN 0 END AS cancellation_code,
    CASE insured WHEN '6' THEN '2' WHEN '' THEN NULL ELSE insured END AS insured_type,
    CASE WHEN regexp_full_match(ibirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND TRY_CAST(ibirth[4:7] AS INT) BETWEEN 1 AND 2016 THEN 2016 - TRY_CAST(ibirth[4:7] AS INT) END AS age,
    CASE WHEN regexp_full_match(dbirth, '(0[1-9]|1[0-2])/[0-9]{4}') AND TRY_CAST(dbirth[4:7] AS INT) BETWEEN 1 AND 2016 THEN 2016 - TRY_CAST(dbirth[4:7] AS INT) END AS d_age,
    2016 - manafactured_year_and_month AS car_age,
    lia_class + plia_acc AS lia,
    pdmg_acc + plia_acc AS acc,
    insured_amount1 + insured_amount2 + insured_amount3 AS insured_amount
FROM trimmed
