SELECT DISTINCT current_price, product_code FROM fact_coded
