SELECT table_name, row_key, rule FROM (
  SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'name_too_long' AS rule FROM products WHERE length(product_name) > 80
  UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), 'price_missing' FROM products WHERE list_price IS NULL
  UNION ALL SELECT 'providers', CAST(supplier_id AS VARCHAR), 'legal_name_too_long' FROM providers WHERE length(legal_name) > 50
  UNION ALL SELECT 'providers', CAST(supplier_id AS VARCHAR), 'trade_name_too_long' FROM providers WHERE length(trade_name) > 30
  UNION ALL SELECT 'shoppers', CAST(customer_id AS VARCHAR), 'name_missing' FROM shoppers WHERE name IS NULL
  UNION ALL SELECT 'shoppers', CAST(customer_id AS VARCHAR), 'name_too_long' FROM shoppers WHERE length(name) > 60
  UNION ALL SELECT 'shoppers', CAST(customer_id AS VARCHAR), 'tax_id_invalid' FROM shoppers WHERE tax_id IS NULL OR length(tax_id) <> 11
  UNION ALL SELECT 'purchases', CAST(sale_id AS VARCHAR), 'status_invalid' FROM purchases
    WHERE upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) IS NULL
       OR upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) NOT IN ('FATURADO', 'CANCELADO', 'EM ABERTO')
  UNION ALL SELECT 'purchases', CAST(sale_id AS VARCHAR), 'date_missing' FROM purchases WHERE sale_date IS NULL
  UNION ALL SELECT 'purchase_lines', CAST(item_id AS VARCHAR), 'product_missing' FROM purchase_lines WHERE product_id IS NULL
  UNION ALL SELECT 'purchase_lines', CAST(item_id AS VARCHAR), 'quantity_missing' FROM purchase_lines WHERE quantity IS NULL
  UNION ALL SELECT 'reviews', CAST(sale_id AS VARCHAR), 'rating_missing' FROM reviews WHERE rating IS NULL
  UNION ALL SELECT 'reviews', CAST(sale_id AS VARCHAR), 'comment_too_long' FROM reviews WHERE comment IS NULL OR length(comment) > 80
)
