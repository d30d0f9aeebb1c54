SELECT from_bank, payment_currency, payment_format, grouping(from_bank) = 1 AS bank_total,
  grouping(payment_currency) = 1 AS currency_total, grouping(payment_format) = 1 AS format_total,
  count(*) AS transfer_count, CAST(sum(CAST(amount_paid AS DECIMAL(24, 6))) AS DOUBLE) AS total_amount_paid,
  count(*) FILTER (WHERE is_laundering) AS illicit_count
FROM transfers GROUP BY CUBE (from_bank, payment_currency, payment_format)
HAVING count(*) > 0
