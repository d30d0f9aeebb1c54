SELECT pattern_type, count(*) AS transfer_count FROM labelled WHERE is_laundering = '1' GROUP BY pattern_type
