-- Monthly rows of the partition year=2024, month=3.
SELECT id, product, amount, sale_date, year, month FROM monthly_rows WHERE year = 2024 AND month = 3
