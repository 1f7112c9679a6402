WITH claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT s.policy_number, f.* EXCLUDE (policy_number)
FROM renewal_spine s LEFT JOIN (SELECT policy_number, sum(c) AS sum_claimants_per_claim, avg(c) AS mean_claimants_per_claim FROM (SELECT policy_number, claim_number, CAST(max(number_of_claimants) AS DOUBLE) AS c FROM claim_rows GROUP BY ALL) GROUP BY policy_number) f USING (policy_number)
