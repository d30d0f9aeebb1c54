SELECT account_id, fan, fan > 0.5 AS fired FROM signals
