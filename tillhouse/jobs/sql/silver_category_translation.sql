SELECT product_category_name, product_category_name_english
FROM raw_category_translation
QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY line_no DESC) = 1
