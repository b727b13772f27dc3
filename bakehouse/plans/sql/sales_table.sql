WITH cur AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1)
SELECT sale_id, customer_id, upper(regexp_replace(status, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS status, sale_date FROM cur
