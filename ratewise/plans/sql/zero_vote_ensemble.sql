SELECT policy_number, CAST(count(*) FILTER (WHERE next_premium = 0) AS INTEGER) AS zero_votes,
    CASE WHEN count(*) FILTER (WHERE next_premium = 0) > 6 THEN 0.0 ELSE avg(next_premium) FILTER (WHERE next_premium <> 0) END AS next_premium
FROM (SELECT DISTINCT policy_number, submission, next_premium FROM premium_submissions WHERE submission BETWEEN 1 AND 11)
GROUP BY policy_number HAVING count(DISTINCT submission) = 11
