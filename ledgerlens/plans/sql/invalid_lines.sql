SELECT line_no, reason FROM checked WHERE reason IS NOT NULL
