WITH illicit AS (
  SELECT DISTINCT a FROM (SELECT from_account AS a FROM transfers WHERE is_laundering
                          UNION ALL SELECT to_account FROM transfers WHERE is_laundering)),
flags AS (
  SELECT r.account_id, i.a IS NOT NULL AS ill,
    list_contains(triggered_rules, 'near_threshold_transactions') AS f1,
    list_contains(triggered_rules, 'high_fan_in_or_out') AS f2,
    list_contains(triggered_rules, 'rapid_succession_transfers') AS f3,
    list_contains(triggered_rules, 'multi_currency_activity') AS f4,
    len(triggered_rules) > 0 AS f5
  FROM rules r LEFT JOIN illicit i ON i.a = r.account_id),
unpivoted AS (
  SELECT 'near_threshold_transactions' AS rule, f1 AS fired, ill FROM flags
  UNION ALL SELECT 'high_fan_in_or_out', f2, ill FROM flags
  UNION ALL SELECT 'rapid_succession_transfers', f3, ill FROM flags
  UNION ALL SELECT 'multi_currency_activity', f4, ill FROM flags
  UNION ALL SELECT 'any', f5, ill FROM flags)
SELECT rule, count(*) FILTER (WHERE fired) AS fired_accounts, count(*) FILTER (WHERE fired AND ill) AS fired_illicit,
  count(*) FILTER (WHERE NOT fired AND ill) AS unfired_illicit
FROM unpivoted GROUP BY rule
