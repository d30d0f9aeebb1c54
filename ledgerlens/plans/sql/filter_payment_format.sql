SELECT * FROM transfers WHERE payment_format = 'ACH'
