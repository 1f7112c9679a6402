WITH claim_rows AS (SELECT DISTINCT * FROM claim_lines)
SELECT * FROM claim_rows
