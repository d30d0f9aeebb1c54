SELECT * FROM transfers WHERE CAST("timestamp" AS DATE) >= DATE '2026-02-22'
