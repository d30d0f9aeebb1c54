SELECT CAST("timestamp" AS DATE) AS day, payment_currency, count(*) AS transfer_count,
  CAST(sum(CAST(amount_paid AS DECIMAL(24, 6))) AS DOUBLE) AS total_amount_paid,
  count(*) FILTER (WHERE is_laundering) AS illicit_count
FROM transfers GROUP BY 1, 2
