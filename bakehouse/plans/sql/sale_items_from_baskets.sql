WITH cur AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1),
entries AS (
  SELECT sale_id, CAST(i - 1 AS INTEGER) AS entry_no, regexp_replace(parts[i], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS piece
  FROM (SELECT sale_id, parts, unnest(range(1, len(parts) + 1)) AS i
        FROM (SELECT sale_id, string_split(basket, ',') AS parts FROM cur WHERE basket IS NOT NULL))
),
names AS (SELECT product_name, min(product_id) AS product_id FROM products GROUP BY 1 HAVING count(*) = 1)
SELECT e.sale_id, e.entry_no, regexp_extract(e.piece, '(?s)\d+X\s*(.*)', 1) AS item_name, n.product_id,
  TRY_CAST(nullif(regexp_extract(e.piece, '(\d+)X', 1), '') AS INTEGER) AS quantity
FROM entries e LEFT JOIN names n ON n.product_name = regexp_extract(e.piece, '(?s)\d+X\s*(.*)', 1)
