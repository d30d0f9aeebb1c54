SELECT line_no, kind, attempt_id, pattern_type FROM attempts
