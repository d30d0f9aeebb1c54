WITH r AS (
  SELECT from_account, "timestamp",
    sum(n) OVER w AS count_24h, CAST(sum(paid) OVER w AS DOUBLE) AS amount_24h
  FROM per_minute
  WINDOW w AS (PARTITION BY from_account ORDER BY "timestamp" RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW))
SELECT t.line_no, t.from_account, t."timestamp", CAST(r.count_24h AS BIGINT) AS count_24h, r.amount_24h
FROM transfers t JOIN r ON t.from_account = r.from_account AND t."timestamp" = r."timestamp"
