WITH members AS (
  SELECT DISTINCT l.pattern_type, unnest([t.from_account, t.to_account]) AS account
  FROM transfers t JOIN labelled l ON t.line_no = l.line_no
  WHERE l.attempt_id >= 0 AND l.pattern_type IS NOT NULL)
SELECT m.pattern_type, count(*) AS attempt_accounts, count(a.entity_id) AS flagged_accounts,
  count(a.entity_id) / count(*) AS flagged_share
FROM members m LEFT JOIN alerts a ON a.entity_id = account GROUP BY m.pattern_type
