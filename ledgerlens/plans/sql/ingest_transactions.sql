SELECT t.*, l.pattern_type, l.attempt_id FROM transfers t JOIN labelled l ON t.line_no = l.line_no
