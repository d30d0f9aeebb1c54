WITH m AS (
  SELECT from_account, count(*) AS transaction_count,
    CAST(sum(CAST(amount_paid AS DECIMAL(24, 6))) AS DOUBLE) AS total_amount
  FROM transfers GROUP BY from_account HAVING count(*) >= 10)
SELECT row_number() OVER (ORDER BY transaction_count DESC, from_account) AS rank, * FROM m
