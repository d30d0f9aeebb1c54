SELECT DISTINCT bank_id, account_number FROM (
  SELECT from_bank AS bank_id, from_account AS account_number FROM transfers
  UNION ALL SELECT to_bank, to_account FROM transfers)
