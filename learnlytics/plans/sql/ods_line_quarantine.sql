-- Dimension log lines that are not one JSON object, with their file and line id.
SELECT logfile, line_id, line
FROM dim_logs
WHERE NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
