WITH claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT s.policy_number, f.* EXCLUDE (policy_number)
FROM renewal_spine s LEFT JOIN (SELECT policy_number, min(gap) AS min_gap, max(gap) AS max_gap, avg(gap) AS mean_gap FROM (
    SELECT policy_number, m - lag(m) OVER (PARTITION BY policy_number ORDER BY m, claim_number) AS gap
    FROM (SELECT policy_number, claim_number, min(CASE WHEN regexp_full_match(accident_date, '[0-9]{4}/(0[1-9]|1[0-2])') THEN CAST(substr(accident_date, 1, 4) AS INTEGER) * 12 + CAST(substr(accident_date, 6, 2) AS INTEGER) END) AS m FROM claim_rows GROUP BY ALL) WHERE m IS NOT NULL
) GROUP BY policy_number) f USING (policy_number)
