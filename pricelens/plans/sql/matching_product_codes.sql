SELECT product_code, count(*) AS repricings FROM selected_all GROUP BY product_code
