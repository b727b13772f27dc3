WITH versions AS (SELECT sale_id, count(DISTINCT loaded_at) AS versions FROM purchases GROUP BY 1),
cur AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1)
SELECT c.sale_id, c.customer_id, upper(regexp_replace(c.status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS status, c.sale_date, c.total,
       CAST(c.loaded_at AS TIMESTAMP) AS loaded_at, v.versions
FROM cur c JOIN versions v ON v.sale_id = c.sale_id
