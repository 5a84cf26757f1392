-- Number of sales rows.
SELECT count(*) AS total_rows FROM sale_rows
