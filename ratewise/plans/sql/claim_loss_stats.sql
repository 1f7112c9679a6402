WITH claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT s.policy_number, f.* EXCLUDE (policy_number)
FROM renewal_spine s LEFT JOIN (SELECT policy_number, avg(paid_loss_amount) AS mean_loss, stddev_samp(paid_loss_amount) AS std_loss, quantile_cont(paid_loss_amount, 0.5) AS median_loss, sum(paid_loss_amount) AS sum_loss, min(paid_loss_amount) AS min_loss, max(paid_loss_amount) AS max_loss, avg(paid_expenses_amount) AS mean_expenses, stddev_samp(paid_expenses_amount) AS std_expenses, quantile_cont(paid_expenses_amount, 0.5) AS median_expenses, sum(paid_expenses_amount) AS sum_expenses, min(paid_expenses_amount) AS min_expenses, max(paid_expenses_amount) AS max_expenses, avg(paid_loss_amount + paid_expenses_amount) AS mean_paid_total, stddev_samp(paid_loss_amount + paid_expenses_amount) AS std_paid_total, quantile_cont(paid_loss_amount + paid_expenses_amount, 0.5) AS median_paid_total, sum(paid_loss_amount + paid_expenses_amount) AS sum_paid_total, min(paid_loss_amount + paid_expenses_amount) AS min_paid_total, max(paid_loss_amount + paid_expenses_amount) AS max_paid_total, avg(number_of_claimants) AS mean_claimants, stddev_samp(number_of_claimants) AS std_claimants, quantile_cont(number_of_claimants, 0.5) AS median_claimants, sum(number_of_claimants) AS sum_claimants, min(number_of_claimants) AS min_claimants, max(number_of_claimants) AS max_claimants FROM claim_rows GROUP BY policy_number) f USING (policy_number)
