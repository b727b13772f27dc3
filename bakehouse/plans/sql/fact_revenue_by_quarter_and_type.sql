WITH cur AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1), feedback AS (
  SELECT row_number() OVER (ORDER BY sale_id NULLS FIRST, rating NULLS FIRST, comment NULLS FIRST) AS feedback_id, sale_id, rating, comment
  FROM reviews
), customers AS (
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
), dim_date AS (
  SELECT row_number() OVER (ORDER BY full_date) AS date_key, full_date,
    CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month, CAST(year(full_date) AS INTEGER) AS year,
    strftime(full_date, '%B') AS month_name, strftime(full_date, '%A') AS weekday_name, CAST(quarter(full_date) AS INTEGER) AS quarter
  FROM (SELECT DISTINCT sale_date AS full_date FROM cur WHERE sale_date IS NOT NULL)
), dim_customer AS (
  SELECT row_number() OVER (ORDER BY c.customer_id) AS customer_key, c.customer_id, c.name, c.tax_id, c.gender, c.birth_date, a.city, a.state
  FROM customers c JOIN (SELECT * FROM addresses QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY address_id) = 1) a
    ON a.customer_id = c.customer_id
), dim_product AS (
  SELECT row_number() OVER (ORDER BY p.product_id) AS product_key, p.product_id, p.product_name, k.type_name, p.list_price AS current_price
  FROM products p JOIN product_kinds k ON k.product_type_id = p.product_type_id
), lines AS (SELECT DISTINCT ON (item_id) * FROM purchase_lines),
priced AS (
  SELECT l.sale_id, l.product_id, l.quantity, coalesce(l.unit_price, p.list_price) AS price
  FROM lines l LEFT JOIN products p ON p.product_id = l.product_id
  WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL AND coalesce(l.unit_price, p.list_price) IS NOT NULL
),
merged AS (
  SELECT sale_id, product_id, sum(quantity) AS quantity, sum(quantity * price) AS line_total FROM priced GROUP BY 1, 2
),
fact_sales AS (
  SELECT d.date_key, dc.customer_key, dp.product_key, f.feedback_id AS feedback_key, m.sale_id,
    CAST(m.quantity AS BIGINT) AS quantity,
    CAST(CASE WHEN m.quantity <> 0 THEN round(CAST(m.line_total AS DECIMAL(38,6)) / m.quantity, 2) END AS DECIMAL(13,2)) AS unit_price,
    CAST(m.line_total AS DECIMAL(38,2)) AS line_total
  FROM merged m
  JOIN cur c ON c.sale_id = m.sale_id
  JOIN feedback f ON f.sale_id = m.sale_id
  JOIN dim_date d ON d.full_date = c.sale_date
  JOIN dim_customer dc ON dc.customer_id = c.customer_id
  JOIN dim_product dp ON dp.product_id = m.product_id
)
SELECT d.year, d.quarter, p.type_name, CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.line_total) AS DECIMAL(38,2)) AS line_total
FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key JOIN dim_product p ON p.product_key = f.product_key
GROUP BY 1, 2, 3
