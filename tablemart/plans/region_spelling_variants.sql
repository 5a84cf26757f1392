-- Normalized regions (lower case, spaces trimmed) stored under two or more spellings.
SELECT lower(trim(region)) AS normalized_region, count(DISTINCT region) AS variant_count, count(*) AS row_count
FROM sale_rows WHERE region IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT region) >= 2
