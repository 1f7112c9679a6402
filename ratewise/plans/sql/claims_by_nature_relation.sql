WITH claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT s.policy_number, f.* EXCLUDE (policy_number, claims_nature_1, claims_nature_2, claims_relation_1, claims_relation_2, claims_relation_3, claims_relation_4, claims_relation_5, claims_relation_6, claims_relation_7), coalesce(f.claims_nature_1, 0) AS claims_nature_1, coalesce(f.claims_nature_2, 0) AS claims_nature_2, coalesce(f.claims_relation_1, 0) AS claims_relation_1, coalesce(f.claims_relation_2, 0) AS claims_relation_2, coalesce(f.claims_relation_3, 0) AS claims_relation_3, coalesce(f.claims_relation_4, 0) AS claims_relation_4, coalesce(f.claims_relation_5, 0) AS claims_relation_5, coalesce(f.claims_relation_6, 0) AS claims_relation_6, coalesce(f.claims_relation_7, 0) AS claims_relation_7
FROM renewal_spine s LEFT JOIN (SELECT policy_number, count(*) FILTER (WHERE nature = 1) AS claims_nature_1, count(*) FILTER (WHERE nature = 2) AS claims_nature_2, count(*) FILTER (WHERE relation = 1) AS claims_relation_1, count(*) FILTER (WHERE relation = 2) AS claims_relation_2, count(*) FILTER (WHERE relation = 3) AS claims_relation_3, count(*) FILTER (WHERE relation = 4) AS claims_relation_4, count(*) FILTER (WHERE relation = 5) AS claims_relation_5, count(*) FILTER (WHERE relation = 6) AS claims_relation_6, count(*) FILTER (WHERE relation = 7) AS claims_relation_7 FROM (SELECT policy_number, claim_number, min(nature_of_the_claim) AS nature, min(drivers_relationship_with_insured) AS relation FROM claim_rows GROUP BY ALL) GROUP BY policy_number) f USING (policy_number)
