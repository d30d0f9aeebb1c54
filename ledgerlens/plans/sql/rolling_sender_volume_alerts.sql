WITH totals AS (
  SELECT a.from_account, a."timestamp" AS t, sum(b.paid) AS amount, sum(b.n) AS n
  FROM per_minute a JOIN per_minute b
    ON a.from_account = b.from_account AND b."timestamp" > a."timestamp" - INTERVAL 24 HOUR AND b."timestamp" <= a."timestamp"
  GROUP BY ALL)
SELECT from_account, min(t) AS first_crossing_time, CAST(arg_min(amount, t) AS DOUBLE) AS amount_24h,
  CAST(arg_min(n, t) AS BIGINT) AS count_24h
FROM totals WHERE amount >= 10000 GROUP BY from_account
