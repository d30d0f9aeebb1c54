SELECT account_id, structuring, fan, CAST(rapid AS DOUBLE) AS rapid, CAST(currency AS DOUBLE) AS currency, rule_score FROM rules
