SELECT "timestamp", from_bank, from_account, to_bank, to_account, amount_received, receiving_currency, amount_paid,
  payment_currency, payment_format, is_laundering, pattern_type, CAST(attempt_id AS VARCHAR) AS attempt_id
FROM labelled
