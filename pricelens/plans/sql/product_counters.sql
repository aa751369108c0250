SELECT (SELECT count(DISTINCT product_code) FROM selected_all) AS matching_products,
       (SELECT count(DISTINCT product_code) FROM fact) AS total_products
