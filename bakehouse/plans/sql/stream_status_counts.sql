WITH cur AS (
  SELECT *, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS skey FROM purchases
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
)
SELECT skey AS status, count(*) AS sales, CAST(sum(total) AS DECIMAL(38,2)) AS billed_total FROM cur GROUP BY 1
