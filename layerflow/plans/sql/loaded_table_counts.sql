-- Rows held by each loaded table.
SELECT 'yellow_trips' AS table_name, count(*) AS row_count FROM yellow_trips
UNION ALL SELECT 'green_trips', count(*) FROM green_trips
UNION ALL SELECT 'green_messages', count(*) FROM green_messages
UNION ALL SELECT 'taxi_zones', count(*) FROM taxi_zones
UNION ALL SELECT 'refined_trips', count(*) FROM refined_trips
UNION ALL SELECT 'people', count(*) FROM people
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'product_sales', count(*) FROM product_sales
