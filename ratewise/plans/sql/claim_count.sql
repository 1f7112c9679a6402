WITH claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT s.policy_number, f.* EXCLUDE (policy_number, n_claim_rows, n_claims), coalesce(f.n_claim_rows, 0) AS n_claim_rows, coalesce(f.n_claims, 0) AS n_claims
FROM renewal_spine s LEFT JOIN (SELECT policy_number, count(*) AS n_claim_rows, count(DISTINCT claim_number) AS n_claims FROM claim_rows GROUP BY policy_number) f USING (policy_number)
