WITH parents(kind, spelling) AS (
    SELECT 'order', order_id FROM raw_orders
    UNION SELECT 'product', product_id FROM raw_products
    UNION SELECT 'seller', seller_id FROM raw_sellers
    UNION SELECT 'customer', customer_id FROM raw_customers
    UNION SELECT 'category', product_category_name FROM raw_category_translation
    UNION SELECT 'zip', geolocation_zip_code_prefix FROM raw_geolocation
), spellings AS (
    SELECT *, lower(regexp_replace(spelling, '^\s+|\s+$', '', 'g')) AS bare,
           if(kind = 'zip', TRY_CAST(regexp_extract(bare, '^(\d{1,5})(-\d+)?$', 1) AS INTEGER)::VARCHAR, bare) AS plain
    FROM (
        SELECT * FROM parents
        UNION ALL BY NAME
        SELECT relation, child_rows, split_part(relation, '_', 2) AS kind, missing_value AS spelling
        FROM quality_orphan_references
    )
)
SELECT orphan.relation, orphan.spelling AS missing_value, min(parent.spelling) AS repaired_value, orphan.child_rows
FROM spellings orphan JOIN spellings parent USING (kind, plain)
WHERE orphan.relation IS NOT NULL AND parent.relation IS NULL AND plain <> ''
GROUP BY ALL
HAVING count(*) = 1
