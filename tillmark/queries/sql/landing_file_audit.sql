SELECT feed, file_name, count(records.line) AS records, count(reason) AS faulty_records,
       min(line_no) FILTER (reason IS NOT NULL) AS first_faulty_line, faulty_records = 0 AS loadable
FROM delivered LEFT JOIN records USING (source, feed, file_name, line_no)
WHERE source = 'unchecked'
GROUP BY feed, file_name
