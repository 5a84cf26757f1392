-- Every monthly row stored as Ctrl-A text: empty strings read back as NULL.
SELECT id, nullif(product, '') AS product, amount, nullif(sale_date, '') AS sale_date, year, month FROM monthly_rows
