-- Per source file: rows, distinct sales, load time range, rows with unusable date or NULL price.
WITH enriched AS (
    SELECT sale_id, product_name, category, price, quantity,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
           region, source_file, loaded_at,
           price * quantity AS total_sale_amount,
           CASE WHEN price >= 500 THEN 'Expensive' WHEN price >= 100 THEN 'Medium' ELSE 'Cheap' END AS price_category
    FROM sale_rows
)
SELECT source_file, count(*) AS row_count, count(DISTINCT sale_id) AS distinct_sales,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) FILTER (WHERE sale_date IS NULL) AS bad_date_rows,
       count(*) FILTER (WHERE price IS NULL) AS null_price_rows
FROM enriched GROUP BY source_file
