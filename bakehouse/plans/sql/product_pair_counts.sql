WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey
  FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
billed AS (SELECT * FROM cur WHERE skey = 'FATURADO' AND total IS NOT NULL),
lines AS (SELECT DISTINCT ON (item_id) item_id, sale_id, product_id, quantity, unit_price FROM purchase_lines),
bl AS (SELECT l.* FROM lines l WHERE l.sale_id IN (SELECT sale_id FROM billed)),
items AS (SELECT DISTINCT sale_id, product_id FROM bl WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sales
FROM items a JOIN items b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
GROUP BY 1, 2
