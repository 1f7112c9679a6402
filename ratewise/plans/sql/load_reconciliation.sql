WITH current_lines AS (
    SELECT * EXCLUDE (stored, place)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY policy_number, insurance_coverage
            ORDER BY recorded_at DESC NULLS LAST, premium DESC NULLS LAST, stored
        ) AS place
        FROM (SELECT *, row_number() OVER () AS stored FROM policy_lines)
    ) WHERE place = 1
), keyed_lines AS (
    SELECT * FROM policy_lines WHERE NOT (policy_number IS NULL OR regexp_full_match(policy_number, '[\t\n\x0B\f\r\x{85}\p{Z}]*') OR insurance_coverage IS NULL OR regexp_full_match(insurance_coverage, '[\t\n\x0B\f\r\x{85}\p{Z}]*'))
), keyed_claims AS (
    SELECT * FROM claim_lines WHERE NOT (claim_number IS NULL OR regexp_full_match(claim_number, '[\t\n\x0B\f\r\x{85}\p{Z}]*') OR policy_number IS NULL OR regexp_full_match(policy_number, '[\t\n\x0B\f\r\x{85}\p{Z}]*'))
), counts AS (
    SELECT (SELECT count(*) FROM policy_lines) AS lines, (SELECT count(*) FROM keyed_lines) AS keyed_lines,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM keyed_lines)) AS line_versions,
        (SELECT count(*) FROM (SELECT DISTINCT policy_number, insurance_coverage FROM keyed_lines)) AS line_keys,
        (SELECT count(*) FROM claim_lines) AS claims, (SELECT count(*) FROM keyed_claims) AS keyed_claims,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM keyed_claims)) AS claim_versions,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM keyed_claims) c WHERE EXISTS (SELECT 1 FROM policy_lines p WHERE p.policy_number = c.policy_number)) AS known_claims
), spine AS (
    SELECT CASE WHEN split <> 'train' THEN 'scoring'
        WHEN policy_number IN (SELECT policy_number FROM policy_exclusions WHERE policy_number IS NOT NULL) THEN 'listed'
        WHEN (SELECT sum(premium) FROM current_lines l WHERE l.policy_number = s.policy_number AND insured_amount3 <> 0) >= 200000 THEN 'premium_outlier'
        WHEN next_premium IS NULL OR next_premium >= 100000 THEN 'target_outlier' ELSE 'training' END AS outcome
    FROM renewal_spine s
)
SELECT 'policy_lines' AS source_table, 'keyless' AS outcome, lines - keyed_lines AS row_count FROM counts
UNION ALL SELECT 'policy_lines', 'repeated', keyed_lines - line_versions FROM counts
UNION ALL SELECT 'policy_lines', 'superseded', line_versions - line_keys FROM counts
UNION ALL SELECT 'policy_lines', 'current', line_keys FROM counts
UNION ALL SELECT 'claim_lines', 'keyless', claims - keyed_claims FROM counts
UNION ALL SELECT 'claim_lines', 'repeated', keyed_claims - claim_versions FROM counts
UNION ALL SELECT 'claim_lines', 'orphan', claim_versions - known_claims FROM counts
UNION ALL SELECT 'claim_lines', 'known', known_claims FROM counts
UNION ALL SELECT 'renewal_spine', o, (SELECT count(*) FROM spine WHERE outcome = o)
FROM unnest(['scoring', 'listed', 'premium_outlier', 'target_outlier', 'training']) AS t(o)
