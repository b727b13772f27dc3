WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey
  FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
billed AS (SELECT * FROM cur WHERE skey = 'FATURADO' AND total IS NOT NULL),
lines AS (SELECT DISTINCT ON (item_id) item_id, sale_id, product_id, quantity, unit_price FROM purchase_lines),
bl AS (SELECT l.* FROM lines l WHERE l.sale_id IN (SELECT sale_id FROM billed)),
withbasket AS (SELECT sale_id, basket FROM cur WHERE basket IS NOT NULL),
entries AS (
  SELECT sale_id, regexp_replace(parts[i], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS piece
  FROM (SELECT sale_id, parts, unnest(range(1, len(parts) + 1)) AS i
        FROM (SELECT sale_id, string_split(basket, ',') AS parts FROM withbasket))
),
names AS (SELECT product_name, min(product_id) AS product_id FROM products GROUP BY 1 HAVING count(*) = 1),
items AS (
  SELECT e.sale_id, n.product_id, TRY_CAST(nullif(regexp_extract(e.piece, '(\d+)X', 1), '') AS INTEGER) AS quantity
  FROM entries e LEFT JOIN names n ON n.product_name = regexp_extract(e.piece, '(?s)\d+X\s*(.*)', 1)
),
bu AS (SELECT sale_id, product_id, sum(quantity) AS u FROM items WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2),
lu AS (
  SELECT sale_id, product_id, sum(quantity) AS u FROM lines
  WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND sale_id IN (SELECT sale_id FROM withbasket)
  GROUP BY 1, 2
)
SELECT coalesce(bu.sale_id, lu.sale_id) AS sale_id, coalesce(bu.product_id, lu.product_id) AS product_id,
       CAST(coalesce(bu.u, 0) AS BIGINT) AS basket_units, CAST(coalesce(lu.u, 0) AS BIGINT) AS line_units
FROM bu FULL OUTER JOIN lu ON bu.sale_id = lu.sale_id AND bu.product_id = lu.product_id
WHERE coalesce(bu.u, 0) <> coalesce(lu.u, 0)
