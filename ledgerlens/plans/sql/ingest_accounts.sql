SELECT DISTINCT CASE WHEN ltrim(bank_id, '0') = '' THEN '0' ELSE ltrim(bank_id, '0') END AS bank_id, account_number,
  bank_name, entity_id, entity_name
FROM bank_accounts WHERE coalesce(regexp_full_match(bank_id, '[0-9]+'), false)
