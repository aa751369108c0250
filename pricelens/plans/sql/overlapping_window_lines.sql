SELECT recorder_id, line_number, min(product_id) AS product_id, count(*) AS windows,
       min(current_price_date) AS first_reprice, max(current_price_date) AS last_reprice
FROM pairs GROUP BY recorder_id, line_number HAVING count(*) >= 2
