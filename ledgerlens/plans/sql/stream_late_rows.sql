SELECT line_no, "timestamp", max_seen, CAST(floor(date_diff('second', "timestamp", max_seen) / 60) AS BIGINT) AS lateness_minutes
FROM max_seen WHERE date_diff('second', "timestamp", max_seen) > 3600
