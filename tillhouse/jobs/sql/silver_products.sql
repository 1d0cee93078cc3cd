SELECT product_id,
       coalesce(product.product_category_name, 'unknown') AS product_category_name,
       product_name_lenght AS product_name_length,
       product_description_lenght AS product_description_length,
       coalesce(product_category_name_english, 'unknown') AS product_category_name_english
FROM raw_products product
LEFT JOIN silver_category_translation category
    ON category.product_category_name = coalesce(product.product_category_name, 'unknown')
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) = 1
