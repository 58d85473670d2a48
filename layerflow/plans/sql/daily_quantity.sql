-- Quantity sold per sale date, largest first.
SELECT s_date, CAST(sum(s_quantity) AS BIGINT) AS q FROM product_sales GROUP BY s_date ORDER BY q DESC
