-- Normalized categories (lower case, spaces trimmed) stored under two or more spellings.
SELECT lower(trim(category)) AS normalized_category, count(DISTINCT category) AS variant_count, count(*) AS row_count
FROM sale_rows WHERE category IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT category) >= 2
