SELECT row_number() OVER (ORDER BY supplier_id) AS address_id, supplier_id, street, 's/n' AS number, CAST(NULL AS VARCHAR) AS complement, district,
  CASE WHEN city IS NULL OR state IS NULL THEN 'Recife' ELSE city END AS city,
  CASE WHEN city IS NULL OR state IS NULL THEN 'PE' ELSE state END AS state,
  postal_code
FROM providers
