SELECT 'purchases' AS child_table, 'customer_id' AS child_column, CAST(customer_id AS BIGINT) AS value, count(*) AS rows FROM purchases WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'purchase_lines' AS child_table, 'sale_id' AS child_column, CAST(sale_id AS BIGINT) AS value, count(*) AS rows FROM purchase_lines WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT sale_id FROM purchases WHERE sale_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'reviews' AS child_table, 'sale_id' AS child_column, CAST(sale_id AS BIGINT) AS value, count(*) AS rows FROM reviews WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT sale_id FROM purchases WHERE sale_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'purchase_lines' AS child_table, 'product_id' AS child_column, CAST(product_id AS BIGINT) AS value, count(*) AS rows FROM purchase_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'recipe_links' AS child_table, 'product_id' AS child_column, CAST(product_id AS BIGINT) AS value, count(*) AS rows FROM recipe_links WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'products' AS child_table, 'product_type_id' AS child_column, CAST(product_type_id AS BIGINT) AS value, count(*) AS rows FROM products WHERE product_type_id IS NOT NULL AND product_type_id NOT IN (SELECT product_type_id FROM product_kinds WHERE product_type_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'recipe_links' AS child_table, 'ingredient_id' AS child_column, CAST(ingredient_id AS BIGINT) AS value, count(*) AS rows FROM recipe_links WHERE ingredient_id IS NOT NULL AND ingredient_id NOT IN (SELECT ingredient_id FROM ingredient_sources WHERE ingredient_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'ingredient_sources' AS child_table, 'supplier_id' AS child_column, CAST(supplier_id AS BIGINT) AS value, count(*) AS rows FROM ingredient_sources WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM providers WHERE supplier_id IS NOT NULL) GROUP BY 3
