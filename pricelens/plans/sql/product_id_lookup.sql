SELECT DISTINCT product_id FROM fact WHERE product_code = (SELECT product_code FROM busiest)
