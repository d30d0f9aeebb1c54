SELECT account_id, total_amount_received, distinct_counterparties_in FROM received
