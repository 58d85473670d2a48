-- Items priced below 10.
SELECT i_item_id, i_price FROM products WHERE i_price < 10
