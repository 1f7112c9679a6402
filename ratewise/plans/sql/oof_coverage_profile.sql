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
folds AS (SELECT policy_number, CAST(ntile(3) OVER (ORDER BY policy_number) - 1 AS INTEGER) AS fold FROM renewal_spine WHERE split = 'train' AND next_premium IS NOT NULL),
items AS (SELECT l.policy_number, l.insurance_coverage AS cat, s.next_premium AS t FROM current_lines l JOIN renewal_spine s USING (policy_number)),
learn AS (SELECT i.*, f.fold FROM items i JOIN folds f USING (policy_number) WHERE i.cat IS NOT NULL AND i.t IS NOT NULL)
SELECT s.policy_number, p.* EXCLUDE (policy_number) FROM renewal_spine s LEFT JOIN (
    SELECT policy_number, avg(v) AS mean_cov, stddev_samp(v) AS std_cov, max(v) - min(v) AS range_cov, quantile_cont(v, 0.0) AS q00_cov, quantile_cont(v, 0.1) AS q10_cov, quantile_cont(v, 0.2) AS q20_cov, quantile_cont(v, 0.3) AS q30_cov, quantile_cont(v, 0.4) AS q40_cov, quantile_cont(v, 0.5) AS q50_cov, quantile_cont(v, 0.6) AS q60_cov, quantile_cont(v, 0.7) AS q70_cov, quantile_cont(v, 0.8) AS q80_cov, quantile_cont(v, 0.9) AS q90_cov, quantile_cont(v, 1.0) AS q100_cov
    FROM (
        SELECT i.policy_number, i.cat, (SELECT avg(l.t) FROM learn l WHERE l.cat = i.cat AND (f.fold IS NULL OR l.fold <> f.fold)) AS v
        FROM (SELECT DISTINCT policy_number, cat FROM items) i LEFT JOIN folds f USING (policy_number)
    ) GROUP BY policy_number
) p USING (policy_number)
