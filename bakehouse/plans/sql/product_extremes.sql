WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey
  FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
billed AS (SELECT * FROM cur WHERE skey = 'FATURADO' AND total IS NOT NULL),
lines AS (SELECT DISTINCT ON (item_id) item_id, sale_id, product_id, quantity, unit_price FROM purchase_lines)
, bl AS (SELECT l.* FROM lines l WHERE l.sale_id IN (SELECT sale_id FROM billed)),
totals AS (
  SELECT p.product_id, p.product_name,
         CAST(coalesce(sum(coalesce(bl.quantity, 0)), 0) AS BIGINT) AS units,
         CAST(coalesce(sum(coalesce(bl.quantity, 0) * coalesce(bl.unit_price, 0)), 0) AS DECIMAL(38,2)) AS revenue
  FROM products p LEFT JOIN bl ON bl.product_id = p.product_id
  GROUP BY 1, 2
), m AS (SELECT * FROM totals ORDER BY units DESC, product_id LIMIT 1),
f AS (SELECT * FROM totals ORDER BY units ASC, product_id LIMIT 1),
t AS (SELECT * FROM totals ORDER BY revenue DESC, product_id LIMIT 1)
SELECT m.product_id AS most_units_id, m.product_name AS most_units_name, m.units AS most_units,
       f.product_id AS fewest_units_id, f.product_name AS fewest_units_name, f.units AS fewest_units,
       t.product_id AS top_revenue_id, t.product_name AS top_revenue_name, t.revenue AS top_revenue
FROM m, f, t
