-- Non-NULL date texts that are not valid yyyy-MM-dd dates, with their row counts.
WITH enriched AS (
    SELECT sale_id, product_name, category, price, quantity,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
           region, source_file, loaded_at,
           price * quantity AS total_sale_amount,
           CASE WHEN price >= 500 THEN 'Expensive' WHEN price >= 100 THEN 'Medium' ELSE 'Cheap' END AS price_category
    FROM sale_rows
)
SELECT s.sale_date, count(*) AS row_count
FROM sale_rows s
WHERE s.sale_date IS NOT NULL
  AND NOT coalesce(regexp_full_match(s.sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(s.sale_date, '%Y-%m-%d') IS NOT NULL, false)
GROUP BY s.sale_date
