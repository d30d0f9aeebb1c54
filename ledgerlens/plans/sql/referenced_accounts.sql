WITH ends AS (
  SELECT DISTINCT bank_id, account_number FROM (
    SELECT from_bank AS bank_id, from_account AS account_number FROM transfers
    UNION ALL SELECT to_bank, to_account FROM transfers))
SELECT a.* FROM bank_accounts a
WHERE regexp_full_match(a.bank_id, '[0-9]+')
  AND EXISTS (SELECT 1 FROM ends e
              WHERE e.bank_id = CASE WHEN ltrim(a.bank_id, '0') = '' THEN '0' ELSE ltrim(a.bank_id, '0') END
                AND e.account_number = a.account_number)
