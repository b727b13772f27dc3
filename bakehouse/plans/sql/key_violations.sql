SELECT 'product_kinds' AS table_name, 'product_type_id' AS key_column, CAST(product_type_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM product_kinds WHERE product_type_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'products', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM products WHERE product_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'providers', 'supplier_id', CAST(supplier_id AS VARCHAR), count(*) FROM providers WHERE supplier_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'name_genders', 'first_name', first_name, count(*) FROM name_genders WHERE first_name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'shoppers', 'customer_id', CAST(customer_id AS VARCHAR), count(*) FROM shoppers WHERE customer_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'purchases', 'sale_id', CAST(sale_id AS VARCHAR), count(*) FROM purchases WHERE sale_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'purchase_lines', 'item_id', CAST(item_id AS VARCHAR), count(*) FROM purchase_lines WHERE item_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
