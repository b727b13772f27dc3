WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey
  FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
billed AS (SELECT * FROM cur WHERE skey = 'FATURADO' AND total IS NOT NULL),
lines AS (SELECT DISTINCT ON (item_id) item_id, sale_id, product_id, quantity, unit_price FROM purchase_lines)
, wk AS (
  SELECT isodow(sale_date) AS weekday, sum(total) AS revenue FROM billed WHERE sale_date IS NOT NULL GROUP BY 1
), best AS (SELECT * FROM wk ORDER BY revenue DESC, weekday LIMIT 1),
worst AS (SELECT * FROM wk ORDER BY revenue ASC, weekday LIMIT 1)
SELECT CAST(b.weekday AS INTEGER) AS best_weekday,
       ['Segunda-feira','Terca-feira','Quarta-feira','Quinta-feira','Sexta-feira','Sabado','Domingo'][b.weekday] AS best_label,
       CAST(b.revenue AS DECIMAL(38,2)) AS best_revenue,
       CAST(w.weekday AS INTEGER) AS worst_weekday,
       ['Segunda-feira','Terca-feira','Quarta-feira','Quinta-feira','Sexta-feira','Sabado','Domingo'][w.weekday] AS worst_label,
       CAST(w.revenue AS DECIMAL(38,2)) AS worst_revenue
FROM best b, worst w
