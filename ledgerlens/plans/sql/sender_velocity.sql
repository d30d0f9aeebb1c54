SELECT account_id, transaction_count, avg_hours_between_txns FROM sent
