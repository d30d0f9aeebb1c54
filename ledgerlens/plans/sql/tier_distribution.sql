SELECT l.risk_level, count(t.account_id) AS account_count
FROM (VALUES ('HIGH'), ('MEDIUM'), ('LOW')) l(risk_level) LEFT JOIN tiers t ON t.risk_level = l.risk_level
GROUP BY l.risk_level
