-- Rows of each partition's last overwrite and of the appends requested after it.
WITH last AS (
    SELECT year, month, max((requested_at, request_id)) AS last_overwrite
    FROM dated_loads WHERE overwrite GROUP BY year, month
)
SELECT f.id, f.product, f.amount, f.sale_date, l.year, l.month
FROM dated_loads l
LEFT JOIN last USING (year, month)
JOIN load_files f ON f.file_path = l.file_path
WHERE last_overwrite IS NULL OR (l.requested_at, l.request_id) >= last_overwrite
