-- The last-arrived version of every sale.
SELECT sale_id, product_name, category, price, quantity, sale_date, region, source_file, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn FROM sale_rows
) WHERE rn = 1
