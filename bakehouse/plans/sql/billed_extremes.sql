WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey
  FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
billed AS (SELECT * FROM cur WHERE skey = 'FATURADO' AND total IS NOT NULL),
lines AS (SELECT DISTINCT ON (item_id) item_id, sale_id, product_id, quantity, unit_price FROM purchase_lines)
, matrix AS (
  SELECT p.product_name,
    CAST(coalesce(sum(CASE WHEN c.skey = 'FATURADO' THEN coalesce(l.quantity, 0) ELSE 0 END), 0) AS BIGINT) AS billed_units,
    CAST(coalesce(sum(CASE WHEN c.skey = 'CANCELADO' THEN coalesce(l.quantity, 0) ELSE 0 END), 0) AS BIGINT) AS cancelled_units,
    CAST(coalesce(sum(CASE WHEN c.skey = 'EM ABERTO' THEN coalesce(l.quantity, 0) ELSE 0 END), 0) AS BIGINT) AS open_units,
    CAST(coalesce(sum(CASE WHEN l.item_id IS NOT NULL AND c.skey IS NULL THEN coalesce(l.quantity, 0) ELSE 0 END), 0) AS BIGINT) AS no_status_units,
    CAST(coalesce(sum(coalesce(l.quantity, 0)), 0) AS BIGINT) AS total_units
  FROM products p LEFT JOIN lines l ON l.product_id = p.product_id LEFT JOIN cur c ON c.sale_id = l.sale_id
  GROUP BY 1
), a AS (SELECT * FROM matrix WHERE total_units > 1 AND billed_units > 0),
m AS (SELECT * FROM a ORDER BY billed_units DESC, product_name LIMIT 1),
f AS (SELECT * FROM a ORDER BY billed_units ASC, product_name LIMIT 1)
SELECT m.product_name AS most_name, m.billed_units AS most_billed_units, f.product_name AS fewest_name, f.billed_units AS fewest_billed_units FROM m, f
