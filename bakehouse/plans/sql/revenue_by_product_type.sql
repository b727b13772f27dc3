WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey
  FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
billed AS (SELECT * FROM cur WHERE skey = 'FATURADO' AND total IS NOT NULL),
lines AS (SELECT DISTINCT ON (item_id) item_id, sale_id, product_id, quantity, unit_price FROM purchase_lines)
SELECT k.type_name,
       CAST(sum(coalesce(l.quantity, 0)) AS BIGINT) AS units,
       CAST(sum(coalesce(l.quantity, 0) * coalesce(l.unit_price, 0)) AS DECIMAL(38,2)) AS revenue
FROM lines l JOIN products p ON p.product_id = l.product_id
LEFT JOIN product_kinds k ON k.product_type_id = p.product_type_id
WHERE l.sale_id IN (SELECT sale_id FROM billed)
GROUP BY 1
