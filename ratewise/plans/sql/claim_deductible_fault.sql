WITH claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT s.policy_number, f.* EXCLUDE (policy_number)
FROM renewal_spine s LEFT JOIN (SELECT policy_number, avg(deductible) AS mean_claim_deductible, sum(deductible) AS sum_claim_deductible, avg(at_fault) AS mean_at_fault, sum(at_fault) AS sum_at_fault FROM claim_rows GROUP BY policy_number) f USING (policy_number)
