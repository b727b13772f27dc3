WITH customers AS (
  SELECT customer_id, name, tax_id, birth_date,
    CASE WHEN g.gender IN ('masculino', 'feminino') THEN g.gender ELSE 'desconhecido' END AS gender
  FROM (
    SELECT customer_id, name, tax_id, min(birth_date) OVER (PARTITION BY customer_id) AS birth_date
    FROM shoppers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY name NULLS LAST, tax_id NULLS LAST) = 1
  ) c LEFT JOIN name_genders g ON g.first_name = split_part(lower(regexp_replace(c.name, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')), ' ', 1)
), addresses AS (
  SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, street NULLS FIRST, number NULLS FIRST, complement NULLS FIRST,
                                     district NULLS FIRST, city NULLS FIRST, state NULLS FIRST, postal_code NULLS FIRST) AS address_id, *
  FROM (
    SELECT customer_id, street, number, complement, district,
      CASE WHEN city IS NULL OR state IS NULL OR postal_code IS NULL THEN 'Recife' ELSE city END AS city,
      CASE WHEN city IS NULL OR state IS NULL OR postal_code IS NULL THEN 'PE' ELSE state END AS state,
      CASE WHEN city IS NULL OR state IS NULL OR postal_code IS NULL THEN '00000-000' ELSE postal_code END AS postal_code
    FROM shoppers
  )
), dim_customer AS (
  SELECT row_number() OVER (ORDER BY c.customer_id) AS customer_key, c.customer_id, c.name, c.tax_id, c.gender, c.birth_date, a.city, a.state
  FROM customers c JOIN (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY address_id) = 1) a
    ON a.customer_id = c.customer_id
)
SELECT * FROM dim_customer
