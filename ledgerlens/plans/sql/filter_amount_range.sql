SELECT * FROM transfers WHERE amount_paid BETWEEN 1000.0 AND 10000.0
