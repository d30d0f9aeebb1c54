WITH target AS (SELECT from_account AS a FROM transfers ORDER BY line_no LIMIT 1),
scoped AS (SELECT t.* FROM transfers t, target WHERE t.from_account = target.a OR t.to_account = target.a),
s_sent AS (
  SELECT from_account AS account_id, count(*) AS transaction_count,
    count(DISTINCT to_account) AS o,
    count(*) FILTER (WHERE amount_paid BETWEEN 9000.0 AND 9999.99) AS near,
    CASE WHEN count(*) > 1
         THEN CAST(date_diff('second', min("timestamp"), max("timestamp")) AS DOUBLE) / 3600.0 / (count(*) - 1)
         ELSE 0.0 END AS gap,
    count(DISTINCT payment_currency) AS cp
  FROM scoped GROUP BY from_account),
s_recv AS (
  SELECT to_account AS account_id, count(DISTINCT from_account) AS i, count(DISTINCT receiving_currency) AS cr
  FROM scoped GROUP BY to_account),
f AS (
  SELECT coalesce(s.account_id, r.account_id) AS account_id, coalesce(transaction_count, 0) AS n,
    coalesce(o, 0) AS o, coalesce(i, 0) AS i, coalesce(near, 0) AS near, coalesce(gap, 0.0) AS gap,
    greatest(coalesce(cp, 0), coalesce(cr, 0)) AS cur
  FROM s_sent s FULL OUTER JOIN s_recv r ON s.account_id = r.account_id),
sig AS (
  SELECT f.*, least(CAST(near AS DOUBLE) / 3.0, 1.0) AS st, least(CAST(greatest(i, o) AS DOUBLE) / 8.0, 1.0) AS fa,
    CASE WHEN gap > 0 AND gap < 24 AND n >= 3 THEN 1.0 ELSE 0.0 END AS ra,
    CASE WHEN cur >= 2 THEN 1.0 ELSE 0.0 END AS cu
  FROM f),
sc AS (SELECT sig.*, (CAST(st AS DOUBLE) + CAST(fa AS DOUBLE) + CAST(ra AS DOUBLE) + CAST(cu AS DOUBLE)) / 4.0 AS rule_score FROM sig)
SELECT account_id, rule_score,
  list_filter([
    CASE WHEN st > 0 THEN 'near_threshold_transactions' END, CASE WHEN fa > 0.5 THEN 'high_fan_in_or_out' END,
    CASE WHEN ra = 1.0 THEN 'rapid_succession_transfers' END, CASE WHEN cu = 1.0 THEN 'multi_currency_activity' END],
    lambda x: x IS NOT NULL) AS triggered_rules,
  CASE WHEN rule_score >= 0.7 THEN 'HIGH' WHEN rule_score >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
  CASE WHEN rule_score >= 0.7 THEN 'report' WHEN rule_score >= 0.4 THEN 'flag_for_review' ELSE 'monitor' END AS recommended_action
FROM sc
