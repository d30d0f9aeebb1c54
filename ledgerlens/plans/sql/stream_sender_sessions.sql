WITH g AS (
  SELECT p.*, CASE WHEN lag("timestamp") OVER w IS NULL
                     OR date_diff('second', lag("timestamp") OVER w, "timestamp") > 1800 THEN 1 ELSE 0 END AS is_start
  FROM per_minute p WINDOW w AS (PARTITION BY from_account ORDER BY "timestamp")),
s AS (SELECT g.*, sum(is_start) OVER (PARTITION BY from_account ORDER BY "timestamp"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT from_account, min("timestamp") AS session_start, max("timestamp") AS session_end,
  CAST(sum(n) AS BIGINT) AS transfer_count, CAST(sum(paid) AS DOUBLE) AS total_amount_paid
FROM s GROUP BY from_account, session_no
