SELECT e.policy_number, max(CAST(list_name = 'duplicate_policy' AS INT)) AS on_duplicate_policy,
    max(CAST(list_name = 'wrong_dbirth' AS INT)) AS on_wrong_dbirth, count(*) AS times_listed, any_value(s.split) AS split
FROM policy_exclusions e LEFT JOIN renewal_spine s USING (policy_number)
WHERE list_name IN ('duplicate_policy', 'wrong_dbirth') AND regexp_replace(e.policy_number, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> ''
GROUP BY e.policy_number
