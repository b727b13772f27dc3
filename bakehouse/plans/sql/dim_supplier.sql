WITH suppliers AS (
  SELECT supplier_id, legal_name, trade_name, tax_id,
    CASE WHEN city IS NULL OR state IS NULL THEN 'Recife' ELSE city END AS city,
    CASE WHEN city IS NULL OR state IS NULL THEN 'PE' ELSE state END AS state
  FROM providers
), dim_supplier AS (SELECT row_number() OVER (ORDER BY supplier_id) AS supplier_key, * FROM suppliers)
SELECT * FROM dim_supplier
