-- Monthly rows outside (2024, 1), plus the (2024, 3) rows written into (2024, 1).
SELECT id, product, amount, sale_date, year, month FROM monthly_rows WHERE NOT (year = 2024 AND month = 1)
UNION ALL
SELECT id, product, amount, sale_date, 2024 AS year, 1 AS month FROM monthly_rows WHERE year = 2024 AND month = 3
