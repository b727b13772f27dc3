WITH dim_product AS (
  SELECT row_number() OVER (ORDER BY p.product_id) AS product_key, p.product_id, p.product_name, k.type_name, p.list_price AS current_price
  FROM products p JOIN product_kinds k ON k.product_type_id = p.product_type_id
)
SELECT * FROM dim_product
