-- The five largest single sales in 'Electronics'.
WITH enriched AS (
    SELECT sale_id, product_name, category, price, quantity,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
           region, source_file, loaded_at,
           price * quantity AS total_sale_amount,
           CASE WHEN price >= 500 THEN 'Expensive' WHEN price >= 100 THEN 'Medium' ELSE 'Cheap' END AS price_category
    FROM sale_rows
)
SELECT product_name, price, quantity, total_sale_amount, region
FROM enriched WHERE category = 'Electronics'
ORDER BY total_sale_amount DESC NULLS LAST, product_name NULLS FIRST, price NULLS FIRST,
         quantity NULLS FIRST, region NULLS FIRST
LIMIT 5
