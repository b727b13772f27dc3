WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey
  FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
billed AS (SELECT * FROM cur WHERE skey = 'FATURADO' AND total IS NOT NULL),
lines AS (SELECT DISTINCT ON (item_id) item_id, sale_id, product_id, quantity, unit_price FROM purchase_lines),
bl AS (SELECT l.* FROM lines l WHERE l.sale_id IN (SELECT sale_id FROM billed)),
units AS (SELECT product_id, sum(quantity) AS units FROM bl WHERE product_id IS NOT NULL GROUP BY 1 HAVING sum(quantity) IS NOT NULL),
pairs AS (SELECT DISTINCT product_id, ingredient_id FROM recipe_links),
names AS (SELECT ingredient_id, min(ingredient_name) AS ingredient_name FROM ingredient_sources GROUP BY 1)
SELECT p.ingredient_id, n.ingredient_name, count(*) AS products, CAST(sum(u.units) AS BIGINT) AS units
FROM pairs p JOIN units u ON u.product_id = p.product_id LEFT JOIN names n ON n.ingredient_id = p.ingredient_id
GROUP BY 1, 2
