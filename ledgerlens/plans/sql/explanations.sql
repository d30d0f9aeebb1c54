SELECT account_id, explanation FROM explained
