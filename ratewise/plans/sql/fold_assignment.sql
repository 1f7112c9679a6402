WITH folds AS (SELECT policy_number, CAST(ntile(5) OVER (ORDER BY policy_number) - 1 AS INTEGER) AS fold FROM renewal_spine WHERE split = 'train' AND next_premium IS NOT NULL)
SELECT policy_number, fold FROM folds
