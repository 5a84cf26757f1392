-- For every category, its five products with the most rounded revenue.
WITH enriched AS (
    SELECT sale_id, product_name, category, price, quantity,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
           region, source_file, loaded_at,
           price * quantity AS total_sale_amount,
           CASE WHEN price >= 500 THEN 'Expensive' WHEN price >= 100 THEN 'Medium' ELSE 'Cheap' END AS price_category
    FROM sale_rows
), revenue AS (
    SELECT product_name, category, CASE WHEN isnan(sum(total_sale_amount)) THEN sum(total_sale_amount) ELSE CAST(round(CAST(sum(total_sale_amount) AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS total_revenue,
           CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM enriched GROUP BY product_name, category
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY category
                    ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST) AS INTEGER) AS rank
    FROM revenue
)
SELECT category, rank, product_name, total_revenue, total_quantity FROM ranked WHERE rank <= 5
