-- Daily revenue over the whole sales-to-items join.
SELECT s_date, CAST(sum(s_quantity * i_price) AS BIGINT) AS total_sales
FROM product_sales JOIN products ON CAST(s_item_id AS BIGINT) = i_item_id
GROUP BY s_date ORDER BY total_sales DESC
