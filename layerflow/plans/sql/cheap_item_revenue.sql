-- Daily revenue from items priced below 10.
SELECT s_date, CAST(sum(s_quantity * i_price) AS BIGINT) AS total_sales
FROM product_sales JOIN products ON CAST(s_item_id AS BIGINT) = i_item_id
WHERE i_price < 10
GROUP BY s_date ORDER BY total_sales DESC
