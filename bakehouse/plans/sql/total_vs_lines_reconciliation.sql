WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey
  FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
billed AS (SELECT * FROM cur WHERE skey = 'FATURADO' AND total IS NOT NULL),
lines AS (SELECT DISTINCT ON (item_id) item_id, sale_id, product_id, quantity, unit_price FROM purchase_lines)
, per AS (
  SELECT sale_id, count(*) AS n,
         sum(CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL THEN quantity * unit_price END) AS amt
  FROM lines GROUP BY 1
)
SELECT c.sale_id, c.total, coalesce(per.n, 0) AS lines,
       CAST(coalesce(per.amt, 0) AS DECIMAL(38,2)) AS lines_amount,
       CAST(c.total - coalesce(per.amt, 0) AS DECIMAL(38,2)) AS difference
FROM cur c LEFT JOIN per ON per.sale_id = c.sale_id
WHERE c.total IS NOT NULL AND c.total - coalesce(per.amt, 0) <> 0
