WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey
  FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
billed AS (SELECT * FROM cur WHERE skey = 'FATURADO' AND total IS NOT NULL),
lines AS (SELECT DISTINCT ON (item_id) item_id, sale_id, product_id, quantity, unit_price FROM purchase_lines)
SELECT p.product_name, CAST(month(b.sale_date) AS INTEGER) AS month, CAST(sum(l.quantity) AS BIGINT) AS units
FROM lines l JOIN billed b ON l.sale_id = b.sale_id JOIN products p ON l.product_id = p.product_id
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
