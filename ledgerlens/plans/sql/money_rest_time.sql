WITH moved AS (SELECT * FROM transfers WHERE from_account <> to_account),
rested AS (
  SELECT p.from_account AS account_id, date_diff('second', r."timestamp", p."timestamp") / 3600.0 AS hours
  FROM moved p ASOF JOIN (SELECT DISTINCT to_account, "timestamp" FROM moved) r
    ON p.from_account = r.to_account AND p."timestamp" > r."timestamp")
SELECT account_id, count(*) AS payment_count, avg(hours) AS avg_rest_hours, min(hours) AS min_rest_hours
FROM rested GROUP BY account_id
