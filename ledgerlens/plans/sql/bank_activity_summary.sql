WITH sides AS (
  SELECT from_bank AS bank_id, from_account AS account, true AS sent, is_laundering AS illicit,
    CAST(amount_paid AS DECIMAL(24, 6)) AS paid, CAST(amount_received AS DECIMAL(24, 6)) AS received FROM transfers
  UNION ALL
  SELECT to_bank, to_account, false, is_laundering AND to_bank <> from_bank,
    CAST(amount_paid AS DECIMAL(24, 6)), CAST(amount_received AS DECIMAL(24, 6)) FROM transfers)
SELECT bank_id, count(*) FILTER (WHERE sent) AS sent_count,
  CAST(coalesce(sum(paid) FILTER (WHERE sent), 0) AS DOUBLE) AS sent_amount,
  count(*) FILTER (WHERE NOT sent) AS received_count,
  CAST(coalesce(sum(received) FILTER (WHERE NOT sent), 0) AS DOUBLE) AS received_amount,
  count(*) FILTER (WHERE illicit) AS illicit_count, count(DISTINCT account) AS distinct_accounts
FROM sides GROUP BY bank_id
