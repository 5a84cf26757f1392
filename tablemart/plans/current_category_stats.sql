-- Category statistics over the last-arrived version of every sale.
WITH current_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn FROM sale_rows
    ) WHERE rn = 1
)
SELECT category, count(*) AS product_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CASE WHEN isnan(avg(price)) THEN avg(price) ELSE CAST(round(CAST(avg(price) AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS avg_price, CASE WHEN isnan(sum(price * quantity)) THEN sum(price * quantity) ELSE CAST(round(CAST(sum(price * quantity) AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS total_revenue
FROM current_rows GROUP BY category
