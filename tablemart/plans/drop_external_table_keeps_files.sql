-- Rows per (category, region) as read back from partition folders: '' reads back as NULL.
SELECT nullif(category, '') AS category, nullif(region, '') AS region, count(*) AS row_count
FROM sale_rows GROUP BY 1, 2
