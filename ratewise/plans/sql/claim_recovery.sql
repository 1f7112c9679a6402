WITH claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT s.policy_number, f.* EXCLUDE (policy_number, n_recovery), coalesce(f.n_recovery, 0) AS n_recovery
FROM renewal_spine s LEFT JOIN (SELECT policy_number, sum(salvage_or_subrogation) AS sum_recovery, avg(salvage_or_subrogation) AS mean_recovery, count(*) FILTER (WHERE salvage_or_subrogation IS NOT NULL AND salvage_or_subrogation <> 0) AS n_recovery FROM claim_rows GROUP BY policy_number) f USING (policy_number)
