SELECT from_account, to_account, count(*) AS transfer_count,
  CAST(sum(CAST(amount_paid AS DECIMAL(24, 6))) AS DOUBLE) AS total_amount_paid,
  count(*) FILTER (WHERE is_laundering) AS illicit_count, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM transfers GROUP BY from_account, to_account
