WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey
  FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
billed AS (SELECT * FROM cur WHERE skey = 'FATURADO' AND total IS NOT NULL),
lines AS (SELECT DISTINCT ON (item_id) item_id, sale_id, product_id, quantity, unit_price FROM purchase_lines)
, daily AS (
  SELECT sale_date, isodow(sale_date) >= 6 AS wkend, sum(total) AS revenue FROM billed WHERE sale_date IS NOT NULL GROUP BY 1
), g AS (
  SELECT count(*) FILTER (WHERE NOT wkend) AS wd_days, sum(revenue) FILTER (WHERE NOT wkend) AS wd_sum,
         count(*) FILTER (WHERE wkend) AS we_days, sum(revenue) FILTER (WHERE wkend) AS we_sum
  FROM daily
)
SELECT wd_days AS weekday_days, CAST(wd_sum AS DOUBLE) / nullif(wd_days, 0) AS weekday_mean,
       we_days AS weekend_days, CAST(we_sum AS DOUBLE) / nullif(we_days, 0) AS weekend_mean,
       CASE WHEN wd_days > 0 AND we_days > 0 THEN 10 * we_sum * wd_days >= 8 * wd_sum * we_days ELSE false END AS viable
FROM g
