-- Per sale month: rows, rows loaded more than 7 days after the sale (UTC days), longest delay.
WITH dated AS (
    SELECT CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS d, loaded_at
    FROM sale_rows
    WHERE regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), delays AS (
    SELECT d, CAST(floor(epoch(loaded_at) / 86400) AS INTEGER) - CAST(d - DATE '1970-01-01' AS INTEGER) AS delay
    FROM dated WHERE d IS NOT NULL
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS row_count,
       count(*) FILTER (WHERE delay > 7) AS late_rows, max(delay) AS max_delay_days
FROM delays GROUP BY 1, 2
