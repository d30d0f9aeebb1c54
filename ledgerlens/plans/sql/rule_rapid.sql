SELECT account_id, CAST(rapid AS DOUBLE) AS rapid, rapid = 1.0 AS fired FROM signals
