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
pol AS (SELECT policy_number, CASE WHEN policy_number IN (SELECT policy_number FROM claim_rows) THEN 1 ELSE 0 END AS is_claim FROM (SELECT DISTINCT policy_number FROM current_lines)),
pairs AS (SELECT DISTINCT policy_number, insured_id FROM current_lines WHERE insured_id IS NOT NULL),
vpairs AS (SELECT DISTINCT policy_number, vehicle_identifier FROM current_lines WHERE vehicle_identifier IS NOT NULL)
SELECT p.policy_number, p.is_claim,
    greatest(p.is_claim, coalesce((SELECT max(q.is_claim) FROM pairs a JOIN pairs b ON a.insured_id = b.insured_id JOIN pol q ON q.policy_number = b.policy_number WHERE a.policy_number = p.policy_number), 0)) AS is_claim_by_person,
    greatest(p.is_claim, coalesce((SELECT max(q.is_claim) FROM vpairs a JOIN vpairs b ON a.vehicle_identifier = b.vehicle_identifier JOIN pol q ON q.policy_number = b.policy_number WHERE a.policy_number = p.policy_number), 0)) AS is_claim_by_car
FROM pol p
