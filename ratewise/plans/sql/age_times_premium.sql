WITH current_lines AS (
    SELECT * EXCLUDE (stored, place)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY policy_number, insurance_coverage
            ORDER BY recorded_at DESC NULLS LAST, premium DESC NULLS LAST, stored
        ) AS place
        FROM (SELECT *, row_number() OVER () AS stored FROM policy_lines)
    ) WHERE place = 1
)
SELECT policy_number, coalesce(age, m) AS age_filled, tot_premium, coalesce(age, m) * tot_premium AS age_x_premium
FROM (SELECT policy_number, CAST(CASE WHEN (regexp_full_match(ib, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(ib, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN 2016 - CAST(substr(ib, 4, 4) AS INTEGER) END AS DOUBLE) AS age, tot_premium
      FROM (SELECT policy_number, arg_min(ibirth, (recorded_at, ibirth)) FILTER (WHERE ibirth IS NOT NULL) AS ib, sum(premium) AS tot_premium FROM current_lines GROUP BY policy_number)) p,
     (SELECT quantile_cont(a, 0.5) AS m FROM (SELECT CASE WHEN (regexp_full_match(ib, '(0[1-9]|1[0-2])/[0-9]{4}') AND CAST(substr(ib, 4, 4) AS INTEGER) BETWEEN 1 AND 2016) THEN 2016 - CAST(substr(ib, 4, 4) AS INTEGER) END AS a FROM (SELECT policy_number, arg_min(ibirth, (recorded_at, ibirth)) FILTER (WHERE ibirth IS NOT NULL) AS ib FROM current_lines GROUP BY policy_number)) WHERE a IS NOT NULL)
