WITH addresses AS (
    SELECT 'seller' AS party, seller_city AS city, seller_state AS state FROM raw_sellers
    UNION ALL SELECT 'customer', customer_city, customer_state FROM raw_customers
), dimension_effects(table_name, column_name, "action", effect) AS (
    SELECT 'geolocation', 'geolocation_zip_code_prefix', 'cast_string', 'none' FROM raw_geolocation
    UNION ALL SELECT party || 's', party || '_zip_code_prefix', 'cast_string', 'none' FROM addresses
    UNION ALL SELECT party || 's', party || '_state', 'upper_trim',
                     if(state <> upper(trim(state, ' ')), 'rewritten', 'none')
              FROM addresses
    UNION ALL SELECT party || 's', party || '_city', 'initcap_trim',
                     if(city <> array_to_string([upper(w[1]) || w[2:] FOR w IN words], ' '), 'rewritten', 'none')
              FROM (SELECT *, string_split(lower(trim(city, ' ')), ' ') AS words FROM addresses)
    UNION ALL SELECT 'products', 'product_category_name', 'fill_null',
                     if(product_category_name IS NULL, 'filled', 'none')
              FROM raw_products
    UNION ALL SELECT 'products', unnest(['product_name_lenght', 'product_description_lenght']), 'rename', 'none'
              FROM raw_products
), effects(batch_id, table_name, column_name, "action", effect) AS (
    SELECT 'batch_1', * FROM dimension_effects
    UNION ALL SELECT batch_id, table_name, column_name, conversion_action,
                     if(cell IS NOT NULL AND NOT readable, 'nulled', 'none')
              FROM converted_values
    UNION ALL SELECT batch_id, 'order_payments', 'payment_type', 'replace_value',
                     if(payment_type = 'not_defined', 'rewritten', 'none')
              FROM raw_order_payments
    UNION ALL SELECT batch_id, 'order_reviews', column_name, 'fill_null', if(cell IS NULL, 'filled', 'none')
              FROM raw_order_reviews
              UNPIVOT INCLUDE NULLS (cell FOR column_name IN (review_comment_title, review_comment_message))
)
SELECT table_name, batch_id, column_name, "action", false AS ignored, count(*) AS total_rows,
       count(*) FILTER (effect = 'filled') AS filled, count(*) FILTER (effect = 'nulled') AS nulled,
       count(*) FILTER (effect = 'rewritten') AS rewritten
FROM effects
GROUP BY ALL
