-- The three summaries, the top five Electronics sales and the top five
-- products, as read through the published tables (where '' partition values read back as NULL).
WITH enriched AS (
    SELECT sale_id, product_name, category, price, quantity,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
           region, source_file, loaded_at,
           price * quantity AS total_sale_amount,
           CASE WHEN price >= 500 THEN 'Expensive' WHEN price >= 100 THEN 'Medium' ELSE 'Cheap' END AS price_category
    FROM sale_rows
), published AS (
    SELECT product_name, price, quantity, total_sale_amount,
           nullif(category, '') AS category, nullif(region, '') AS region
    FROM enriched
), sales AS (
    SELECT product_name, price, quantity, total_sale_amount, region FROM published
    WHERE category = 'Electronics'
    ORDER BY total_sale_amount DESC NULLS LAST, product_name NULLS FIRST, price NULLS FIRST,
             quantity NULLS FIRST, region NULLS FIRST
    LIMIT 5
), products AS (
    SELECT product_name, category,
           CASE WHEN isnan(sum(total_sale_amount)) THEN sum(total_sale_amount)
                ELSE CAST(round(CAST(sum(total_sale_amount) AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS total_revenue,
           CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM published GROUP BY product_name, category
    ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST, category NULLS FIRST
    LIMIT 5
), cents AS (
    SELECT category, region, quantity,
           total_sale_amount AS amount FROM enriched
), summaries AS (
    SELECT 'category_stats' AS section, category, CAST(NULL AS VARCHAR) AS region, CAST(sum(quantity) AS BIGINT) AS quantity,
           CASE WHEN isnan(sum(amount)) THEN sum(amount) ELSE CAST(round(CAST(sum(amount) AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS amount
    FROM cents GROUP BY category
    UNION ALL
    SELECT 'region_stats', NULL, region, count(*),
           CASE WHEN isnan(sum(amount)) THEN sum(amount) ELSE CAST(round(CAST(sum(amount) AS DECIMAL(38, 10)), 2) AS DOUBLE) END
    FROM cents GROUP BY region
    UNION ALL
    SELECT 'category_region_stats', nullif(category, ''), region, count(*),
           CASE WHEN isnan(sum(amount)) THEN sum(amount) ELSE CAST(round(CAST(sum(amount) AS DECIMAL(38, 10)), 2) AS DOUBLE) END
    FROM cents GROUP BY category, region
)
SELECT section,
       CAST(row_number() OVER (PARTITION BY section ORDER BY category NULLS FIRST, region NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST) AS INTEGER) AS rank,
       CAST(NULL AS VARCHAR) AS product_name, category, region, amount, quantity
FROM summaries
UNION ALL
SELECT 'top_sales_in_category' AS section,
       CAST(row_number() OVER (ORDER BY total_sale_amount DESC NULLS LAST, product_name NULLS FIRST, price NULLS FIRST,
                                        quantity NULLS FIRST, region NULLS FIRST) AS INTEGER) AS rank,
       product_name, CAST(NULL AS VARCHAR) AS category, region, total_sale_amount AS amount, CAST(quantity AS BIGINT) AS quantity
FROM sales
UNION ALL
SELECT 'top_products_by_revenue' AS section,
       CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST, category NULLS FIRST) AS INTEGER) AS rank,
       product_name, category, CAST(NULL AS VARCHAR) AS region, total_revenue AS amount, total_quantity AS quantity
FROM products
