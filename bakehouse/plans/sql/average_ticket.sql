WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey
  FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
billed AS (SELECT * FROM cur WHERE skey = 'FATURADO' AND total IS NOT NULL),
lines AS (SELECT DISTINCT ON (item_id) item_id, sale_id, product_id, quantity, unit_price FROM purchase_lines)
SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(38,2)) AS revenue, count(*) AS sales,
       CAST(sum(total) AS DOUBLE) / nullif(count(*), 0) AS average_ticket
FROM billed
