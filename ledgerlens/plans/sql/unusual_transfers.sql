WITH history AS (
  SELECT *, count(*) OVER earlier AS n, sum(CAST(amount_paid AS DECIMAL(24, 6))) OVER earlier AS total
  FROM transfers
  WINDOW earlier AS (PARTITION BY from_account, payment_currency ORDER BY "timestamp"
                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING))
SELECT line_no, from_account, "timestamp", payment_currency, amount_paid, n AS history_count,
  CAST(total AS DOUBLE) / n AS history_mean,
  CASE WHEN total <> 0 THEN amount_paid / (CAST(total AS DOUBLE) / n) END AS times_usual
FROM history WHERE n >= 10 AND amount_paid > 0 AND CAST(amount_paid AS DECIMAL(24, 6)) * n >= total * 10
