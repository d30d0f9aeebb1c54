SELECT account_id, triggered_rules FROM rules
