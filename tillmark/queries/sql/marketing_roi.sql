SELECT * FROM report ORDER BY date DESC
