SELECT account_id, CAST(currency AS DOUBLE) AS currency, currency = 1.0 AS fired FROM signals
