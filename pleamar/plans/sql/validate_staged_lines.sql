WITH $staged
SELECT run_id, line_no::INTEGER AS line_no, reason, column_name, line_text
FROM faults JOIN lines USING (run_id, line_no)
