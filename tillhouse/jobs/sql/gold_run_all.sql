WITH totals AS (
    SELECT 'fact_order_items' AS table_name, count(*) AS row_count, sum(total_amount::DECIMAL(24, 2)) AS total
    FROM gold_fact_order_items
    UNION ALL SELECT 'order_summary', count(*), sum(total_amount::DECIMAL(24, 2)) FROM gold_order_summary
    UNION ALL SELECT 'customer_metrics', count(*), sum(total_spent::DECIMAL(24, 2)) FROM gold_customer_metrics
    UNION ALL SELECT 'seller_performance', count(*), sum(total_revenue::DECIMAL(24, 2)) FROM gold_seller_performance
    UNION ALL SELECT 'product_performance', count(*), sum(total_sales::DECIMAL(24, 2)) FROM gold_product_performance
)
SELECT table_name, row_count, coalesce(total, 0)::DOUBLE AS control_total
FROM totals
