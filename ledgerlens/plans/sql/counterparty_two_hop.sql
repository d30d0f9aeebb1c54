WITH target AS (SELECT from_account AS a FROM transfers ORDER BY line_no LIMIT 1),
hops AS (
  SELECT from_account AS a, to_account AS b FROM transfers WHERE from_account <> to_account
  UNION ALL SELECT to_account, from_account FROM transfers WHERE from_account <> to_account),
d1 AS (SELECT h.b AS account_id, count(*) AS transfer_count FROM hops h, target WHERE h.a = target.a GROUP BY h.b),
d2 AS (
  SELECT h.b AS account_id, count(*) AS transfer_count FROM hops h, target
  WHERE h.a IN (SELECT account_id FROM d1) AND h.b <> target.a AND h.b NOT IN (SELECT account_id FROM d1)
  GROUP BY h.b)
SELECT account_id, 1 AS distance, transfer_count FROM d1
UNION ALL SELECT account_id, 2, transfer_count FROM d2
