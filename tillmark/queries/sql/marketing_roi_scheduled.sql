SELECT * EXCLUDE (cpa) FROM report
