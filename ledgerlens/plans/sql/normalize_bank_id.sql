SELECT raw_bank,
  CASE WHEN regexp_full_match(raw_bank, '[0-9]+')
       THEN CASE WHEN ltrim(raw_bank, '0') = '' THEN '0' ELSE ltrim(raw_bank, '0') END END AS bank_id,
  regexp_full_match(raw_bank, '[0-9]+') AS valid
FROM (SELECT DISTINCT raw_bank FROM (SELECT from_bank AS raw_bank FROM ledger UNION ALL SELECT to_bank FROM ledger)
      WHERE raw_bank IS NOT NULL)
