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
claim_rows AS (SELECT DISTINCT * FROM claim_lines),
m AS (SELECT vehicle_make_and_model1 AS value, row_number() OVER (ORDER BY vehicle_make_and_model1) - 1 AS code FROM (SELECT DISTINCT vehicle_make_and_model1 FROM current_lines WHERE vehicle_make_and_model1 IS NOT NULL)),
n AS (SELECT vehicle_make_and_model2 AS value, row_number() OVER (ORDER BY vehicle_make_and_model2) - 1 AS code FROM (SELECT DISTINCT vehicle_make_and_model2 FROM current_lines WHERE vehicle_make_and_model2 IS NOT NULL)),
t AS (SELECT coding_of_vehicle_branding_type AS value, row_number() OVER (ORDER BY coding_of_vehicle_branding_type) - 1 AS code FROM (SELECT DISTINCT coding_of_vehicle_branding_type FROM current_lines WHERE coding_of_vehicle_branding_type IS NOT NULL)),
c AS (SELECT distribution_channel AS value, row_number() OVER (ORDER BY distribution_channel) - 1 AS code FROM (SELECT DISTINCT distribution_channel FROM current_lines WHERE distribution_channel IS NOT NULL)),
policies AS (
    SELECT policy_number, sum((pdmg_acc + plia_acc) * premium) AS loaded, sum(premium) AS premium,
        first(vehicle_make_and_model1 ORDER BY recorded_at NULLS FIRST, vehicle_make_and_model1) FILTER (WHERE vehicle_make_and_model1 IS NOT NULL) AS m_value,
        first(vehicle_make_and_model2 ORDER BY recorded_at NULLS FIRST, vehicle_make_and_model2) FILTER (WHERE vehicle_make_and_model2 IS NOT NULL) AS n_value,
        first(coding_of_vehicle_branding_type ORDER BY recorded_at NULLS FIRST, coding_of_vehicle_branding_type) FILTER (WHERE coding_of_vehicle_branding_type IS NOT NULL) AS t_value,
        first(distribution_channel ORDER BY recorded_at NULLS FIRST, distribution_channel) FILTER (WHERE distribution_channel IS NOT NULL) AS c_value
    FROM current_lines GROUP BY policy_number
),
claimed AS (SELECT policy_number, sum(deductible) AS deductible FROM claim_rows GROUP BY policy_number)
SELECT s.policy_number, m.code * n.code AS model_product, m.code * n.code * t.code AS model_type_product,
    c.code * loaded AS channel_x_acc_premium, deductible * premium AS deductible_x_premium
FROM renewal_spine s
LEFT JOIN policies p USING (policy_number)
LEFT JOIN claimed d USING (policy_number)
LEFT JOIN m ON m.value = p.m_value
LEFT JOIN n ON n.value = p.n_value
LEFT JOIN t ON t.value = p.t_value
LEFT JOIN c ON c.value = p.c_value
