-- Usable current sales, each category and region in its most frequent spelling.
WITH usable AS (
    SELECT sale_id, product_name, price, quantity, sale_date,
           nullif(trim(category, ' '), '') AS category, nullif(trim(region, ' '), '') AS region
    FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn FROM sale_rows)
    WHERE rn = 1 AND quantity IS NOT NULL AND isfinite(price)
      AND regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL
),
categories AS (
    SELECT lower(category) AS low, category AS spelling, row_number() OVER (PARTITION BY lower(category) ORDER BY count(*) DESC, category) AS rn
    FROM usable WHERE category IS NOT NULL GROUP BY category
),
regions AS (
    SELECT lower(region) AS low, region AS spelling, row_number() OVER (PARTITION BY lower(region) ORDER BY count(*) DESC, region) AS rn
    FROM usable WHERE region IS NOT NULL GROUP BY region
)
SELECT sale_id, product_name, price, quantity, sale_date, price * quantity AS total_sale_amount,
       CASE WHEN price >= 500 THEN 'Expensive' WHEN price >= 100 THEN 'Medium' ELSE 'Cheap' END AS price_category,
       c.spelling AS category, r.spelling AS region
FROM usable
LEFT JOIN categories c ON c.low = lower(category) AND c.rn = 1
LEFT JOIN regions r ON r.low = lower(region) AND r.rn = 1
