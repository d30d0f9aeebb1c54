WITH used AS (
  SELECT from_bank AS bank, from_account AS account FROM transfers UNION SELECT to_bank, to_account FROM transfers),
owners AS (
  SELECT account_number, entity_id, min(entity_name) AS entity_name
  FROM bank_accounts JOIN used ON account_number = account
    AND bank = CASE WHEN ltrim(bank_id, '0') = '' THEN '0' ELSE ltrim(bank_id, '0') END
  GROUP BY account_number, entity_id)
SELECT o.entity_id, min(o.entity_name) AS entity_name, count(DISTINCT a.entity_id) AS alert_count,
  list_sort(list(DISTINCT a.entity_id)) AS accounts, max(risk_score) AS risk_score,
  arg_max(risk_level, risk_score) AS risk_level, arg_max(recommended_action, risk_score) AS recommended_action
FROM alerts a LEFT JOIN owners o ON o.account_number = a.entity_id GROUP BY o.entity_id
