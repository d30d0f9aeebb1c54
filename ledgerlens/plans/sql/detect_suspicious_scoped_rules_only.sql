WITH scoped AS (
  SELECT * FROM transfers
  WHERE CAST("timestamp" AS DATE) BETWEEN DATE '2026-02-09' AND DATE '2026-02-22' AND payment_format = 'ACH'),
s_sent AS (
  SELECT from_account AS account_id, count(*) AS transaction_count,
    count(DISTINCT to_account) AS distinct_counterparties_out,
    count(*) FILTER (WHERE amount_paid BETWEEN 9000.0 AND 9999.99) AS near_threshold_count,
    CASE WHEN count(*) > 1
         THEN CAST(date_diff('second', min("timestamp"), max("timestamp")) AS DOUBLE) / 3600.0 / (count(*) - 1)
         ELSE 0.0 END AS avg_hours_between_txns,
    count(DISTINCT payment_currency) AS currencies_paid
  FROM scoped GROUP BY from_account),
s_recv AS (
  SELECT to_account AS account_id, count(DISTINCT from_account) AS distinct_counterparties_in,
    count(DISTINCT receiving_currency) AS currencies_received
  FROM scoped GROUP BY to_account),
f AS (
  SELECT coalesce(s.account_id, r.account_id) AS account_id, coalesce(transaction_count, 0) AS transaction_count,
    coalesce(distinct_counterparties_out, 0) AS o, coalesce(distinct_counterparties_in, 0) AS i,
    coalesce(near_threshold_count, 0) AS near, coalesce(avg_hours_between_txns, 0.0) AS gap,
    greatest(coalesce(currencies_paid, 0), coalesce(currencies_received, 0)) AS cur
  FROM s_sent s FULL OUTER JOIN s_recv r ON s.account_id = r.account_id),
sig AS (
  SELECT f.*, least(CAST(near AS DOUBLE) / 3.0, 1.0) AS st, least(CAST(greatest(i, o) AS DOUBLE) / 8.0, 1.0) AS fa,
    CASE WHEN gap > 0 AND gap < 24 AND transaction_count >= 3 THEN 1.0 ELSE 0.0 END AS ra,
    CASE WHEN cur >= 2 THEN 1.0 ELSE 0.0 END AS cu
  FROM f),
sc AS (
  SELECT sig.*, (CAST(st AS DOUBLE) + CAST(fa AS DOUBLE) + CAST(ra AS DOUBLE) + CAST(cu AS DOUBLE)) / 4.0 AS score,
    list_filter([
      CASE WHEN st > 0 THEN 'structuring with ' || CAST(near AS VARCHAR)
        || ' transactions near the limit' END,
      CASE WHEN fa > 0.5 THEN 'up to ' || CAST(greatest(i, o) AS VARCHAR)
        || ' counterparties in one direction' END,
      CASE WHEN ra = 1.0 THEN CAST(transaction_count AS VARCHAR) || ' transfers at gaps of '
        || printf('%.1f', gap) || ' hours' END,
      CASE WHEN cu = 1.0 THEN CAST(cur AS VARCHAR)
        || ' different currencies' END], lambda x: x IS NOT NULL) AS clauses
  FROM sig),
tiered AS (
  SELECT sc.*, CASE WHEN score >= 0.7 THEN 'HIGH' WHEN score >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    CASE WHEN score >= 0.7 THEN 'report' WHEN score >= 0.4 THEN 'flag_for_review' ELSE 'monitor' END AS recommended_action
  FROM sc)
SELECT row_number() OVER (ORDER BY score DESC, account_id) AS rank, account_id AS entity_id, 'account' AS entity_type,
  score AS risk_score, risk_level, 'UNSPECIFIED' AS pattern_type,
  risk_level || ' risk, ' || printf('%.2f', score) || ', for account ' || account_id
    || CASE WHEN len(clauses) > 0 THEN ': ' || array_to_string(clauses, ', ') || '.' ELSE ': no rule fired.' END
    AS explanation,
  recommended_action
FROM tiered WHERE risk_level <> 'LOW'
