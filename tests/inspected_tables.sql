-- Per published table: rows, columns, partition columns, partitions.
WITH detail AS (
    SELECT 'sales_transformed' AS table_name, count(*) AS row_count, 9 AS column_count, 2 AS partition_column_count,
           (SELECT count(*) FROM (SELECT DISTINCT nullif(category, ''), nullif(region, '') FROM sale_rows)) AS partition_count
    FROM sale_rows
), cat AS (
    SELECT 'sales_category_stats', count(DISTINCT coalesce(category, chr(0))), 5, 0, 0 FROM sale_rows
), reg AS (
    SELECT 'sales_region_stats', count(DISTINCT coalesce(region, chr(0))), 4, 0, 0 FROM sale_rows
), pairs AS (
    SELECT 'sales_category_region_stats',
           (SELECT count(*) FROM (SELECT DISTINCT category, region FROM sale_rows)), 4, 1,
           (SELECT count(*) FROM (SELECT DISTINCT nullif(category, '') FROM sale_rows))
), all_tables AS (
    SELECT * FROM detail UNION ALL SELECT * FROM cat UNION ALL SELECT * FROM reg UNION ALL SELECT * FROM pairs
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(column_count AS INTEGER) AS column_count,
       CAST(partition_column_count AS INTEGER) AS partition_column_count, CAST(partition_count AS BIGINT) AS partition_count,
       CAST(least(row_count, 5) AS BIGINT) AS sample_size
FROM all_tables
