WITH customers AS (
  SELECT customer_id, name, tax_id, birth_date,
    CASE WHEN g.gender IN ('masculino', 'feminino') THEN g.gender ELSE 'desconhecido' END AS gender
  FROM (
    SELECT customer_id, name, tax_id, min(birth_date) OVER (PARTITION BY customer_id) AS birth_date
    FROM shoppers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY name NULLS LAST, tax_id NULLS LAST) = 1
  ) c LEFT JOIN name_genders g ON g.first_name = split_part(lower(regexp_replace(c.name, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')), ' ', 1)
)
SELECT customer_id, name, tax_id, gender, birth_date FROM customers
