SELECT 'purchases' AS table_name, count(*) AS rows FROM purchases
UNION ALL SELECT 'purchase_lines', count(*) FROM purchase_lines
UNION ALL SELECT 'products', count(*) FROM products
