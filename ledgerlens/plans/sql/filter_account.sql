WITH target AS (SELECT from_account AS a FROM transfers ORDER BY line_no LIMIT 1)
SELECT t.* FROM transfers t, target WHERE t.from_account = target.a OR t.to_account = target.a
