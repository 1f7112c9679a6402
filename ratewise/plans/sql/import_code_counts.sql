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
    count(*) FILTER (WHERE imported_or_domestic_car = 10) AS n_import_10,
    CAST(n_import_10 > 0 AS INT) AS has_import_10,
    count(*) FILTER (WHERE imported_or_domestic_car = 20) AS n_import_20,
    CAST(n_import_20 > 0 AS INT) AS has_import_20,
    count(*) FILTER (WHERE imported_or_domestic_car = 21) AS n_import_21,
    CAST(n_import_21 > 0 AS INT) AS has_import_21,
    count(*) FILTER (WHERE imported_or_domestic_car = 22) AS n_import_22,
    CAST(n_import_22 > 0 AS INT) AS has_import_22,
    count(*) FILTER (WHERE imported_or_domestic_car = 23) AS n_import_23,
    CAST(n_import_23 > 0 AS INT) AS has_import_23,
    count(*) FILTER (WHERE imported_or_domestic_car = 24) AS n_import_24,
    CAST(n_import_24 > 0 AS INT) AS has_import_24,
    count(*) FILTER (WHERE imported_or_domestic_car = 30) AS n_import_30,
    CAST(n_import_30 > 0 AS INT) AS has_import_30,
    count(*) FILTER (WHERE imported_or_domestic_car = 40) AS n_import_40,
    CAST(n_import_40 > 0 AS INT) AS has_import_40,
    count(*) FILTER (WHERE imported_or_domestic_car = 50) AS n_import_50,
    CAST(n_import_50 > 0 AS INT) AS has_import_50,
    count(*) FILTER (WHERE imported_or_domestic_car = 90) AS n_import_90,
    CAST(n_import_90 > 0 AS INT) AS has_import_90
FROM current_lines GROUP BY policy_number
