WITH ingredients AS (SELECT ingredient_id, min(ingredient_name) AS ingredient_name FROM ingredient_sources GROUP BY 1), dim_ingredient AS (SELECT row_number() OVER (ORDER BY ingredient_id) AS ingredient_key, ingredient_id, ingredient_name FROM ingredients), suppliers AS (
  SELECT supplier_id, legal_name, trade_name, tax_id,
    CASE WHEN city IS NULL OR state IS NULL THEN 'Recife' ELSE city END AS city,
    CASE WHEN city IS NULL OR state IS NULL THEN 'PE' ELSE state END AS state
  FROM providers
), dim_supplier AS (SELECT row_number() OVER (ORDER BY supplier_id) AS supplier_key, * FROM suppliers)
SELECT DISTINCT i.ingredient_key, s.supplier_key
FROM ingredient_sources x JOIN dim_ingredient i ON i.ingredient_id = x.ingredient_id JOIN dim_supplier s ON s.supplier_id = x.supplier_id
