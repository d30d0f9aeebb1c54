WITH lt AS (SELECT t.*, l.attempt_id FROM transfers t JOIN labelled l ON t.line_no = l.line_no WHERE l.attempt_id >= 0),
acc AS (SELECT attempt_id, count(DISTINCT a) AS account_count FROM (
          SELECT attempt_id, from_account AS a FROM lt UNION ALL SELECT attempt_id, to_account FROM lt) GROUP BY attempt_id),
cur AS (SELECT attempt_id, count(DISTINCT c) AS currency_count FROM (
          SELECT attempt_id, payment_currency AS c FROM lt UNION ALL SELECT attempt_id, receiving_currency FROM lt)
        GROUP BY attempt_id),
base AS (SELECT attempt_id, count(*) AS transfer_count, min("timestamp") AS first_time, max("timestamp") AS last_time,
           CAST(sum(CAST(amount_paid AS DECIMAL(24, 6))) AS DOUBLE) AS total_amount_paid FROM lt GROUP BY attempt_id)
SELECT b.attempt_id, a2.pattern_type, b.transfer_count, acc.account_count, b.first_time, b.last_time,
  b.total_amount_paid, cur.currency_count
FROM base b JOIN acc USING (attempt_id) JOIN cur USING (attempt_id)
LEFT JOIN (SELECT attempt_id, pattern_type FROM attempts WHERE kind = 'begin') a2 USING (attempt_id)
