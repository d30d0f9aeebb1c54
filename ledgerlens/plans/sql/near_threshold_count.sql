SELECT account_id, near_threshold_count FROM sent
