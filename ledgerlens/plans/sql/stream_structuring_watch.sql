SELECT from_account, CAST("timestamp" AS DATE) AS day, count(*) AS near_count,
  CAST(sum(CAST(amount_paid AS DECIMAL(24, 6))) AS DOUBLE) AS near_amount,
  min("timestamp") AS first_time, max("timestamp") AS last_time
FROM transfers WHERE amount_paid BETWEEN 9000.0 AND 9999.99
GROUP BY 1, 2 HAVING count(*) >= 3
