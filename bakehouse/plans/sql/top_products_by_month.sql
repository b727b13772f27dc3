WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey
  FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
billed AS (SELECT * FROM cur WHERE skey = 'FATURADO' AND total IS NOT NULL),
lines AS (SELECT DISTINCT ON (item_id) item_id, sale_id, product_id, quantity, unit_price FROM purchase_lines)
, u AS (
  SELECT CAST(year(b.sale_date) AS INTEGER) AS year, CAST(month(b.sale_date) AS INTEGER) AS month, l.product_id,
         CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units
  FROM lines l JOIN billed b ON b.sale_id = l.sale_id
  WHERE b.sale_date IS NOT NULL AND l.product_id IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT year, month, CAST(rank AS INTEGER) AS rank, product_id, units FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY units DESC, product_id) AS rank FROM u
) WHERE rank <= 3
