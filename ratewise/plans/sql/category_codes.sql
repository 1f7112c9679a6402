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
claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM (
SELECT DISTINCT 'distribution_channel' AS column_name, distribution_channel AS value FROM current_lines WHERE distribution_channel IS NOT NULL
UNION
SELECT DISTINCT 'vehicle_make_and_model1' AS column_name, vehicle_make_and_model1 AS value FROM current_lines WHERE vehicle_make_and_model1 IS NOT NULL
UNION
SELECT DISTINCT 'vehicle_make_and_model2' AS column_name, vehicle_make_and_model2 AS value FROM current_lines WHERE vehicle_make_and_model2 IS NOT NULL
UNION
SELECT DISTINCT 'coding_of_vehicle_branding_type' AS column_name, coding_of_vehicle_branding_type AS value FROM current_lines WHERE coding_of_vehicle_branding_type IS NOT NULL
UNION
SELECT DISTINCT 'iply_area' AS column_name, iply_area AS value FROM current_lines WHERE iply_area IS NOT NULL
UNION
SELECT DISTINCT 'aassured_zip' AS column_name, aassured_zip AS value FROM current_lines WHERE aassured_zip IS NOT NULL
UNION
SELECT DISTINCT 'vehicle_identifier' AS column_name, vehicle_identifier AS value FROM current_lines WHERE vehicle_identifier IS NOT NULL
UNION
SELECT DISTINCT 'insured_id' AS column_name, insured_id AS value FROM current_lines WHERE insured_id IS NOT NULL
UNION
SELECT DISTINCT 'cause_of_loss' AS column_name, cause_of_loss AS value FROM claim_rows WHERE cause_of_loss IS NOT NULL
)
