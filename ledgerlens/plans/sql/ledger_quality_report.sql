WITH c AS (
  SELECT count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid,
    count(*) FILTER (WHERE reason = 'timestamp') AS invalid_timestamp,
    count(*) FILTER (WHERE reason = 'bank') AS invalid_bank,
    count(*) FILTER (WHERE reason = 'account') AS invalid_account,
    count(*) FILTER (WHERE reason = 'amount') AS invalid_amount,
    count(*) FILTER (WHERE reason = 'label') AS invalid_label
  FROM checked),
rep AS (
  SELECT coalesce(sum(n - 1), 0) AS repeated FROM (
    SELECT count(*) AS n FROM ledger
    GROUP BY "timestamp", from_bank, from_account, to_bank, to_account, amount_received, receiving_currency,
      amount_paid, payment_currency, payment_format, is_laundering)),
late AS (SELECT count(*) AS late FROM max_seen WHERE date_diff('second', "timestamp", max_seen) > 3600),
selfs AS (SELECT count(*) AS self_transfers FROM transfers WHERE from_bank = to_bank AND from_account = to_account)
SELECT measure, CAST(value AS BIGINT) AS value FROM (
  SELECT 'lines' AS measure, lines AS value FROM c UNION ALL SELECT 'valid', valid FROM c
  UNION ALL SELECT 'invalid_timestamp', invalid_timestamp FROM c UNION ALL SELECT 'invalid_bank', invalid_bank FROM c
  UNION ALL SELECT 'invalid_account', invalid_account FROM c UNION ALL SELECT 'invalid_amount', invalid_amount FROM c
  UNION ALL SELECT 'invalid_label', invalid_label FROM c UNION ALL SELECT 'repeated', repeated FROM rep
  UNION ALL SELECT 'late', late FROM late UNION ALL SELECT 'self_transfers', self_transfers FROM selfs)
