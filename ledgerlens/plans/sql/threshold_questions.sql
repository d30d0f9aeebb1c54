WITH tagged AS (
  SELECT 'busy_ach' AS question, 10 AS least, * FROM transfers
  WHERE payment_format = 'ACH' AND CAST("timestamp" AS DATE) BETWEEN '2026-02-09' AND '2026-02-22' AND amount_paid <= 10000
  UNION ALL SELECT 'near_limit', 3, * FROM transfers WHERE amount_paid BETWEEN 9000 AND 9999.99
  UNION ALL SELECT 'large', 1, * FROM transfers WHERE amount_paid >= 100000),
counted AS (
  SELECT question, from_account, count(*) AS transaction_count,
    CAST(sum(CAST(amount_paid AS DECIMAL(24, 6))) AS DOUBLE) AS total_amount
  FROM tagged GROUP BY question, from_account, least HAVING count(*) >= least)
SELECT question, row_number() OVER (PARTITION BY question ORDER BY transaction_count DESC, from_account) AS rank,
  from_account, transaction_count, total_amount
FROM counted
