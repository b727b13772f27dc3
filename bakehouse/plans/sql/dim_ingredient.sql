WITH ingredients AS (SELECT ingredient_id, min(ingredient_name) AS ingredient_name FROM ingredient_sources GROUP BY 1), dim_ingredient AS (SELECT row_number() OVER (ORDER BY ingredient_id) AS ingredient_key, ingredient_id, ingredient_name FROM ingredients)
SELECT * FROM dim_ingredient
