-- Every monthly row in its own partition, with a typed date and no region yet.
SELECT id, product AS product_name, amount,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
       CAST(NULL AS VARCHAR) AS region, year, month
FROM monthly_rows
