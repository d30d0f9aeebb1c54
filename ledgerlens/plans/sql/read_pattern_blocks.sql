SELECT row_text, pattern_type, attempt_id FROM blocks
