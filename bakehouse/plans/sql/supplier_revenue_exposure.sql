WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey
  FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
billed AS (SELECT * FROM cur WHERE skey = 'FATURADO' AND total IS NOT NULL),
lines AS (SELECT DISTINCT ON (item_id) item_id, sale_id, product_id, quantity, unit_price FROM purchase_lines),
bl AS (SELECT l.* FROM lines l WHERE l.sale_id IN (SELECT sale_id FROM billed)),
rev AS (
  SELECT p.product_id, coalesce(sum(coalesce(bl.quantity, 0) * coalesce(bl.unit_price, 0)), 0) AS revenue
  FROM (SELECT DISTINCT product_id FROM products) p LEFT JOIN bl ON bl.product_id = p.product_id GROUP BY 1
),
dep AS (
  SELECT DISTINCT s.supplier_id, r.product_id
  FROM recipe_links r JOIN ingredient_sources s ON s.ingredient_id = r.ingredient_id
)
SELECT v.supplier_id, v.trade_name, count(*) AS products, CAST(sum(rev.revenue) AS DECIMAL(38,2)) AS revenue
FROM dep JOIN rev ON rev.product_id = dep.product_id JOIN providers v ON v.supplier_id = dep.supplier_id
GROUP BY 1, 2
