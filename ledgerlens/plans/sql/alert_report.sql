SELECT rank, entity_id AS account, risk_level, round_even(risk_score, 2) AS score, recommended_action, explanation FROM alerts
