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
SELECT s.policy_number, f.* EXCLUDE (policy_number)
FROM renewal_spine s LEFT JOIN (SELECT c.policy_number, max(CASE WHEN c.dob_of_driver IS NULL OR p.ib IS NULL THEN 1 WHEN regexp_replace(c.dob_of_driver, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> regexp_replace(p.ib, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') THEN 1 ELSE 0 END) AS birth_changed,
    max(CASE WHEN CAST(c.marital_status_of_driver AS VARCHAR) IS NULL OR p.fm IS NULL THEN 1 WHEN regexp_replace(CAST(c.marital_status_of_driver AS VARCHAR), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> regexp_replace(p.fm, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') THEN 1 ELSE 0 END) AS marriage_changed,
    max(CASE WHEN c.vehicle_identifier IS NULL OR p.vh IS NULL THEN 1 WHEN regexp_replace(c.vehicle_identifier, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> regexp_replace(p.vh, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') THEN 1 ELSE 0 END) AS vehicle_changed
FROM claim_rows c LEFT JOIN (SELECT policy_number, arg_min(ibirth, (recorded_at, ibirth)) FILTER (WHERE ibirth IS NOT NULL) AS ib, arg_min(fmarriage, (recorded_at, fmarriage)) FILTER (WHERE fmarriage IS NOT NULL) AS fm, arg_min(vehicle_identifier, (recorded_at, vehicle_identifier)) FILTER (WHERE vehicle_identifier IS NOT NULL) AS vh FROM current_lines GROUP BY policy_number) p
    ON c.policy_number = p.policy_number
WHERE c.drivers_relationship_with_insured = 1 GROUP BY c.policy_number) f USING (policy_number)
