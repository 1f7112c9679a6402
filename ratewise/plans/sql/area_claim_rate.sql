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
pol AS (SELECT policy_number, arg_min(iply_area, (recorded_at, iply_area)) FILTER (WHERE iply_area IS NOT NULL) AS iply_area, arg_min(distribution_channel, (recorded_at, distribution_channel)) FILTER (WHERE distribution_channel IS NOT NULL) AS distribution_channel, arg_min(vehicle_make_and_model1, (recorded_at, vehicle_make_and_model1)) FILTER (WHERE vehicle_make_and_model1 IS NOT NULL) AS vehicle_make_and_model1, arg_min(replacement_cost_of_insured_vehicle, (recorded_at, replacement_cost_of_insured_vehicle)) FILTER (WHERE replacement_cost_of_insured_vehicle IS NOT NULL) AS repl, arg_min(engine_displacement_cc, (recorded_at, engine_displacement_cc)) FILTER (WHERE engine_displacement_cc IS NOT NULL) AS engine, arg_min(qpt, (recorded_at, qpt)) FILTER (WHERE qpt IS NOT NULL) AS qpt, sum(premium) FILTER (WHERE insured_amount3 <> 0) AS premium_total, sum(premium) AS premium_all, sum(premium) FILTER (WHERE insured_amount3 <> 0 AND regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '車責') AS premium_liability, sum(premium) FILTER (WHERE insured_amount3 <> 0 AND regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '車損') AS premium_damage, sum(premium) FILTER (WHERE insured_amount3 <> 0 AND regexp_replace(main_insurance_coverage_group, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') = '竊盜') AS premium_theft FROM current_lines GROUP BY policy_number)
SELECT iply_area, count(*) AS n_policies, count(*) FILTER (WHERE policy_number IN (SELECT policy_number FROM claim_rows)) AS n_claimed, n_claimed / n_policies AS claim_rate FROM pol GROUP BY iply_area
