SELECT ingredient_id, min(ingredient_name) AS ingredient_name, CAST(NULL AS INTEGER) AS stock FROM ingredient_sources GROUP BY 1
