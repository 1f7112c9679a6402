SELECT s.policy_number, f.* EXCLUDE (policy_number)
FROM renewal_spine s LEFT JOIN (
    SELECT policy_number,
        CAST(coalesce(bool_or(drivers_relationship_with_insured = 1), false) AS INT) AS has_relation_1,
        CAST(coalesce(bool_or(drivers_relationship_with_insured = 2), false) AS INT) AS has_relation_2,
        CAST(coalesce(bool_or(drivers_relationship_with_insured = 3), false) AS INT) AS has_relation_3,
        CAST(coalesce(bool_or(drivers_relationship_with_insured = 4), false) AS INT) AS has_relation_4,
        CAST(coalesce(bool_or(drivers_relationship_with_insured = 5), false) AS INT) AS has_relation_5,
        CAST(coalesce(bool_or(drivers_relationship_with_insured = 6), false) AS INT) AS has_relation_6,
        CAST(coalesce(bool_or(drivers_relationship_with_insured = 7), false) AS INT) AS has_relation_7,
        CAST(coalesce(bool_or(nature_of_the_claim = 1), false) AS INT) AS has_nature_1,
        CAST(coalesce(bool_or(nature_of_the_claim = 2), false) AS INT) AS has_nature_2,
        CAST(coalesce(bool_or(drivers_gender = 1), false) AS INT) AS has_driver_gender_1,
        CAST(coalesce(bool_or(drivers_gender = 2), false) AS INT) AS has_driver_gender_2,
        CAST(coalesce(bool_or(marital_status_of_driver = 1), false) AS INT) AS has_driver_marital_1,
        CAST(coalesce(bool_or(marital_status_of_driver = 2), false) AS INT) AS has_driver_marital_2,
        CAST(coalesce(bool_or(lower(regexp_replace(claim_status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'closed'), false) AS INT) AS has_status_closed,
        CAST(coalesce(bool_or(lower(regexp_replace(claim_status, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = 'open'), false) AS INT) AS has_status_open
    FROM claim_lines GROUP BY policy_number
) f USING (policy_number)
