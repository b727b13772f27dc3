WITH dim_product AS (
  SELECT row_number() OVER (ORDER BY p.product_id) AS product_key, p.product_id, p.product_name, k.type_name, p.list_price AS current_price
  FROM products p JOIN product_kinds k ON k.product_type_id = p.product_type_id
), ingredients AS (SELECT ingredient_id, min(ingredient_name) AS ingredient_name FROM ingredient_sources GROUP BY 1), dim_ingredient AS (SELECT row_number() OVER (ORDER BY ingredient_id) AS ingredient_key, ingredient_id, ingredient_name FROM ingredients)
SELECT DISTINCT p.product_key, i.ingredient_key
FROM recipe_links r JOIN dim_product p ON p.product_id = r.product_id JOIN dim_ingredient i ON i.ingredient_id = r.ingredient_id
