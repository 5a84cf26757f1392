-- The last-arrived version of every sale, in the month of its date.
WITH current_rows AS (
    SELECT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS day
    FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn FROM sale_rows)
    WHERE rn = 1
)
SELECT sale_id AS id, product_name AS product, price * quantity AS amount, sale_date,
       CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month
FROM current_rows
