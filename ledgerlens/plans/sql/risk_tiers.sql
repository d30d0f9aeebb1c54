SELECT account_id, hybrid_score, risk_level, recommended_action FROM tiers
