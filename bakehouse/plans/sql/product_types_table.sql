SELECT product_type_id, type_name FROM product_kinds
