-- Per category: rows with negative quantity, units returned and refunded amount.
SELECT category, count(*) AS return_rows, CAST(-sum(quantity) AS BIGINT) AS returned_units,
       CASE WHEN isnan(sum(-(price * quantity))) THEN sum(-(price * quantity))
            ELSE CAST(round(CAST(sum(-(price * quantity)) AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS refund_amount
FROM sale_rows WHERE quantity < 0 GROUP BY category
