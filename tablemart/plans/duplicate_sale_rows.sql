-- Sale ids carried by two or more rows: rows, versions, exact repeats, load time range.
WITH distinct_rows AS (
    SELECT sale_id, loaded_at, count(*) AS copies
    FROM sale_rows
    GROUP BY sale_id, product_name, category, price, quantity, sale_date, region, source_file, loaded_at
)
SELECT sale_id, CAST(sum(copies) AS BIGINT) AS row_count, count(DISTINCT loaded_at) AS versions,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM distinct_rows GROUP BY sale_id HAVING sum(copies) > 1
