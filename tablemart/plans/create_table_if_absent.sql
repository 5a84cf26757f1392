-- Every monthly row, stored in its own (year, month) partition.
SELECT id, product, amount, sale_date, year, month FROM monthly_rows
