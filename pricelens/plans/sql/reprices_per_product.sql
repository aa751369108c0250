SELECT product_code, count(DISTINCT current_price_date) AS reprices, count(DISTINCT date) AS sale_days,
       min(current_price_date) AS first_reprice, max(current_price_date) AS last_reprice
FROM fact_coded GROUP BY product_code
