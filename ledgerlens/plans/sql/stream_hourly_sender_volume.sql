SELECT from_account, date_trunc('hour', "timestamp") AS window_start, count(*) AS transfer_count,
  CAST(sum(CAST(amount_paid AS DECIMAL(24, 6))) AS DOUBLE) AS total_amount_paid
FROM max_seen WHERE max_seen IS NULL OR date_diff('second', "timestamp", max_seen) <= 96 * 3600
GROUP BY 1, 2
