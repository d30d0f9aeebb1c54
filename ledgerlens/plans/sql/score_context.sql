SELECT account_id, hybrid_score, triggered_rules, risk_level, transaction_count, near_threshold_count,
  distinct_counterparties_in, distinct_counterparties_out, avg_hours_between_txns, unique_currencies_used
FROM tiers
