WITH RECURSIVE steps AS (SELECT DISTINCT from_account, to_account, "timestamp" AS t, is_laundering FROM transfers),
chains AS (
  SELECT to_account AS account_id, t, 1 AS hops FROM steps WHERE is_laundering
  UNION
  SELECT s.to_account, s.t, c.hops + 1 FROM chains c JOIN steps s ON s.from_account = c.account_id AND s.t > c.t)
SELECT account_id, min(t) AS first_exposed, CAST(min(hops) AS INTEGER) AS min_hops FROM chains GROUP BY account_id
