SELECT coalesce(s.account_id, r.account_id) AS account_id, coalesce(s.currencies_paid, 0) AS currencies_paid,
  coalesce(r.currencies_received, 0) AS currencies_received,
  greatest(coalesce(s.currencies_paid, 0), coalesce(r.currencies_received, 0)) AS unique_currencies_used
FROM sent s FULL OUTER JOIN received r ON s.account_id = r.account_id
