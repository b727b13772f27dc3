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
), ranked AS (
SELECT *, CASE WHEN (SELECT sum(revenue) FROM totals) = 0 THEN 0.0
               ELSE CAST(revenue AS DOUBLE) * 100.0 / CAST((SELECT sum(revenue) FROM totals) AS DOUBLE) END AS revenue_share
FROM totals)
SELECT product_id, product_name, units, 'R$ ' || format('{:,.2f}', revenue) AS revenue_text,
       format('{:,.2f}', round(revenue_share, 2)) || '%' AS share_text
FROM ranked
