WITH target AS (
  SELECT CASE WHEN ltrim(from_bank, '0') = '' THEN '0' ELSE ltrim(from_bank, '0') END AS b
  FROM checked WHERE reason IS NULL ORDER BY line_no LIMIT 1)
SELECT t.* FROM transfers t, target WHERE t.from_bank = target.b OR t.to_bank = target.b
