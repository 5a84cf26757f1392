-- Per (year, month) partition: rows, rows with unparseable dates, rows dated in another month.
WITH parsed AS (
    SELECT year, month,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS d
    FROM monthly_rows
)
SELECT year, month, count(*) AS row_count,
       count(*) FILTER (WHERE d IS NULL) AS unparseable_rows,
       count(*) FILTER (WHERE d IS NOT NULL AND (year(d) <> year OR month(d) <> month)) AS other_month_rows
FROM parsed GROUP BY year, month
