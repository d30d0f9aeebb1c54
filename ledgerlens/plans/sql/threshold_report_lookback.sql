WITH m AS (
  SELECT from_account, count(*) AS transaction_count,
    CAST(sum(CAST(amount_paid AS DECIMAL(24, 6))) AS DOUBLE) AS total_amount
  FROM transfers WHERE amount_paid <= 10000.0 AND CAST("timestamp" AS DATE) >= DATE '2026-02-15'
  GROUP BY from_account HAVING count(*) >= 5)
SELECT row_number() OVER (ORDER BY transaction_count DESC, from_account) AS rank, * FROM m
