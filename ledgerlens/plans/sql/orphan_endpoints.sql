WITH uses AS (
  SELECT from_bank AS bank_id, from_account AS account_number FROM transfers
  UNION ALL
  SELECT to_bank, to_account FROM transfers WHERE NOT (to_bank = from_bank AND to_account = from_account)),
known AS (
  SELECT CASE WHEN ltrim(bank_id, '0') = '' THEN '0' ELSE ltrim(bank_id, '0') END AS bank_id, account_number
  FROM bank_accounts WHERE regexp_full_match(bank_id, '[0-9]+'))
SELECT u.bank_id, u.account_number, count(*) AS transfer_count FROM uses u
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.bank_id = u.bank_id AND k.account_number = u.account_number)
GROUP BY u.bank_id, u.account_number
