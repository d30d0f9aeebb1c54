SELECT * FROM transfers WHERE CAST("timestamp" AS DATE) BETWEEN DATE '2026-02-09' AND DATE '2026-02-15'
