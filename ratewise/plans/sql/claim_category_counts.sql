WITH claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT s.policy_number, f.* EXCLUDE (policy_number, n_relation_1, n_relation_2, n_relation_3, n_relation_4, n_relation_5, n_relation_6, n_relation_7, n_nature_1, n_nature_2, n_driver_gender_1, n_driver_gender_2, n_driver_marital_1, n_driver_marital_2, n_status_closed, n_status_open), coalesce(f.n_relation_1, 0) AS n_relation_1, coalesce(f.n_relation_2, 0) AS n_relation_2, coalesce(f.n_relation_3, 0) AS n_relation_3, coalesce(f.n_relation_4, 0) AS n_relation_4, coalesce(f.n_relation_5, 0) AS n_relation_5, coalesce(f.n_relation_6, 0) AS n_relation_6, coalesce(f.n_relation_7, 0) AS n_relation_7, coalesce(f.n_nature_1, 0) AS n_nature_1, coalesce(f.n_nature_2, 0) AS n_nature_2, coalesce(f.n_driver_gender_1, 0) AS n_driver_gender_1, coalesce(f.n_driver_gender_2, 0) AS n_driver_gender_2, coalesce(f.n_driver_marital_1, 0) AS n_driver_marital_1, coalesce(f.n_driver_marital_2, 0) AS n_driver_marital_2, coalesce(f.n_status_closed, 0) AS n_status_closed, coalesce(f.n_status_open, 0) AS n_status_open
FROM renewal_spine s LEFT JOIN (SELECT policy_number, count(*) FILTER (WHERE drivers_relationship_with_insured = 1) AS n_relation_1, count(*) FILTER (WHERE drivers_relationship_with_insured = 2) AS n_relation_2, count(*) FILTER (WHERE drivers_relationship_with_insured = 3) AS n_relation_3, count(*) FILTER (WHERE drivers_relationship_with_insured = 4) AS n_relation_4, count(*) FILTER (WHERE drivers_relationship_with_insured = 5) AS n_relation_5, count(*) FILTER (WHERE drivers_relationship_with_insured = 6) AS n_relation_6, count(*) FILTER (WHERE drivers_relationship_with_insured = 7) AS n_relation_7, count(*) FILTER (WHERE nature_of_the_claim = 1) AS n_nature_1, count(*) FILTER (WHERE nature_of_the_claim = 2) AS n_nature_2, count(*) FILTER (WHERE drivers_gender = 1) AS n_driver_gender_1, count(*) FILTER (WHERE drivers_gender = 2) AS n_driver_gender_2, count(*) FILTER (WHERE marital_status_of_driver = 1) AS n_driver_marital_1, count(*) FILTER (WHERE marital_status_of_driver = 2) AS n_driver_marital_2, count(*) FILTER (WHERE lower(regexp_replace(claim_status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'closed') AS n_status_closed, count(*) FILTER (WHERE lower(regexp_replace(claim_status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'open') AS n_status_open FROM claim_rows GROUP BY policy_number) f USING (policy_number)
