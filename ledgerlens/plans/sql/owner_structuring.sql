WITH owners AS (
  SELECT DISTINCT CASE WHEN ltrim(bank_id, '0') = '' THEN '0' ELSE ltrim(bank_id, '0') END AS bank, account_number, entity_id
  FROM bank_accounts WHERE coalesce(regexp_full_match(bank_id, '[0-9]+'), false))
SELECT entity_id, CAST("timestamp" AS DATE) AS day, count(DISTINCT (from_bank, from_account)) AS account_count,
  count(*) AS transfer_count, CAST(sum(CAST(amount_paid AS DECIMAL(24, 6))) AS DOUBLE) AS total_amount
FROM transfers JOIN owners ON from_bank = bank AND from_account = account_number
WHERE CAST(amount_paid AS DECIMAL(24, 6)) < 10000
GROUP BY entity_id, day HAVING sum(CAST(amount_paid AS DECIMAL(24, 6))) >= 10000
