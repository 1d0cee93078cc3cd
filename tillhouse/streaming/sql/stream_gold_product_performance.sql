SELECT * FROM gold_product_performance
