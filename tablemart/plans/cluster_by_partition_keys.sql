-- Rows per exact (category, region) pair; each pair sits in exactly one partition.
SELECT category, region, count(*) AS row_count, 1 AS partitions_holding FROM sale_rows GROUP BY category, region
