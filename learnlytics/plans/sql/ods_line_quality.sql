-- Lines kept and dropped per dimension log file.
SELECT
    logfile,
    count(*) AS total_lines,
    count(*) FILTER (WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) AS kept_lines,
    count(*) - count(*) FILTER (WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END) AS dropped_lines
FROM dim_logs
GROUP BY logfile
