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
ent AS (SELECT policy_number, arg_min(insured_id, (recorded_at, insured_id)) FILTER (WHERE insured_id IS NOT NULL) AS ins, arg_min(vehicle_identifier, (recorded_at, vehicle_identifier)) FILTER (WHERE vehicle_identifier IS NOT NULL) AS veh FROM current_lines GROUP BY policy_number)
SELECT e.policy_number, i.v AS insured_vehicles, i.p AS insured_policies, i.n AS insured_lines
FROM ent e JOIN (SELECT insured_id AS ins, count(DISTINCT vehicle_identifier) AS v, count(DISTINCT policy_number) AS p, count(*) AS n FROM current_lines GROUP BY insured_id) i USING (ins)
