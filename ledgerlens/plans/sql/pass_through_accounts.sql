WITH moved AS (
  SELECT *, CAST(amount_paid AS DECIMAL(24, 6)) AS paid, CAST(amount_received AS DECIMAL(24, 6)) AS received
  FROM transfers WHERE from_account <> to_account),
receipts AS (
  SELECT r.to_account AS account_id, EXISTS (
    SELECT 1 FROM moved p
    WHERE p.from_account = r.to_account AND p.payment_currency = r.receiving_currency
      AND p."timestamp" > r."timestamp" AND p."timestamp" <= r."timestamp" + INTERVAL 48 HOUR
      AND p.paid <= r.received AND p.paid * 10 >= r.received * 9) AS passed
  FROM moved r)
SELECT account_id, count(*) AS receipt_count, count(*) FILTER (WHERE passed) AS passed_count,
  count(*) FILTER (WHERE passed) / count(*) AS passed_share
FROM receipts GROUP BY account_id HAVING bool_or(passed)
