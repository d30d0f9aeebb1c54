SELECT account_id, transaction_count, total_amount_sent, avg_amount_sent, amount_std_sent, max_amount,
  distinct_counterparties_out FROM sent
