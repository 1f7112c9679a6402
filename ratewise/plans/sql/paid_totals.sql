WITH claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT s.policy_number, coalesce(f.l, 0.0) AS paid_loss, coalesce(f.e, 0.0) AS paid_expenses, coalesce(f.l, 0.0) + coalesce(f.e, 0.0) AS paid_tot
FROM renewal_spine s LEFT JOIN (SELECT policy_number, sum(paid_loss_amount) AS l, sum(paid_expenses_amount) AS e FROM claim_rows GROUP BY policy_number) f USING (policy_number)
