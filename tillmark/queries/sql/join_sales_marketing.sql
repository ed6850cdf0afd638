SELECT * FROM sales JOIN spend USING (date)
