SELECT min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS copies,
  "timestamp", from_account, to_account, amount_paid
FROM ledger
GROUP BY "timestamp", from_bank, from_account, to_bank, to_account, amount_received, receiving_currency,
  amount_paid, payment_currency, payment_format, is_laundering
HAVING count(*) >= 2
