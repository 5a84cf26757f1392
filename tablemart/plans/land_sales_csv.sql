-- The seven landed columns of every sales row.
SELECT sale_id, product_name, category, price, quantity, sale_date, region FROM sale_rows
