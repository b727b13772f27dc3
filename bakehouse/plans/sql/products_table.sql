SELECT product_id, product_type_id, product_name, CAST(list_price AS DECIMAL(13,2)) AS list_price, stock FROM products
