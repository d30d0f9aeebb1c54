SELECT account_id, structuring, structuring > 0 AS fired FROM signals
