-- Sold lines with the English category of their product.
SELECT sold_lines.*, coalesce(product_category_name_english, 'unknown') AS category
FROM sold_lines LEFT JOIN silver_products USING (product_id)
