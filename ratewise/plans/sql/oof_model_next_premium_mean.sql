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
items AS (SELECT l.policy_number, l.vehicle_make_and_model1 AS cat, s.next_premium AS t FROM current_lines l JOIN renewal_spine s USING (policy_number)),
learn AS (SELECT i.*, f.fold FROM items i JOIN folds f USING (policy_number) WHERE i.cat IS NOT NULL AND i.t IS NOT NULL)
SELECT s.policy_number, p.v AS oof_model1_next_premium FROM renewal_spine s LEFT JOIN (
    SELECT i.policy_number, avg((SELECT avg(l.t) FROM learn l WHERE l.cat = i.cat AND (f.fold IS NULL OR l.fold <> f.fold))) AS v
    FROM items i LEFT JOIN folds f USING (policy_number) GROUP BY i.policy_number
) p USING (policy_number)
