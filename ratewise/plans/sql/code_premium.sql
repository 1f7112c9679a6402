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
SELECT l.policy_number, avg(imported_or_domestic_car * premium) AS mean_import_x_premium, sum(imported_or_domestic_car * premium) AS sum_import_x_premium,
    avg(area_code * premium) AS mean_area_x_premium, sum(area_code * premium) AS sum_area_x_premium
FROM current_lines l LEFT JOIN (
    SELECT iply_area, row_number() OVER (ORDER BY iply_area) - 1 AS area_code
    FROM (SELECT DISTINCT iply_area FROM current_lines WHERE iply_area IS NOT NULL)
) a USING (iply_area)
GROUP BY l.policy_number
