WITH addresses AS (
  SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, street NULLS FIRST, number NULLS FIRST, complement NULLS FIRST,
                                     district NULLS FIRST, city NULLS FIRST, state NULLS FIRST, postal_code NULLS FIRST) AS address_id, *
  FROM (
    SELECT customer_id, street, number, complement, district,
      CASE WHEN city IS NULL OR state IS NULL OR postal_code IS NULL THEN 'Recife' ELSE city END AS city,
      CASE WHEN city IS NULL OR state IS NULL OR postal_code IS NULL THEN 'PE' ELSE state END AS state,
      CASE WHEN city IS NULL OR state IS NULL OR postal_code IS NULL THEN '00000-000' ELSE postal_code END AS postal_code
    FROM shoppers
  )
)
SELECT address_id, customer_id, street, number, complement, district, city, state, postal_code FROM addresses
