SELECT supplier_id, ingredient_id FROM ingredient_sources
