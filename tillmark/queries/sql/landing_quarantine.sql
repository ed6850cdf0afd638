SELECT feed, file_name, line_no, line, reason
FROM records
WHERE source = 'unchecked' AND reason IS NOT NULL
