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
SELECT 'vehicle_make_and_model1' AS column_name, count(DISTINCT vehicle_make_and_model1) AS n_distinct FROM current_lines
UNION ALL
SELECT 'vehicle_make_and_model2' AS column_name, count(DISTINCT vehicle_make_and_model2) AS n_distinct FROM current_lines
UNION ALL
SELECT 'coding_of_vehicle_branding_type' AS column_name, count(DISTINCT coding_of_vehicle_branding_type) AS n_distinct FROM current_lines
UNION ALL
SELECT 'iply_area' AS column_name, count(DISTINCT iply_area) AS n_distinct FROM current_lines
UNION ALL
SELECT 'aassured_zip' AS column_name, count(DISTINCT aassured_zip) AS n_distinct FROM current_lines
UNION ALL
SELECT 'distribution_channel' AS column_name, count(DISTINCT distribution_channel) AS n_distinct FROM current_lines
UNION ALL
SELECT 'insurance_coverage' AS column_name, count(DISTINCT insurance_coverage) AS n_distinct FROM current_lines
