SELECT DISTINCT current_price_date AS value,
       'Переоценка ' || strftime(current_price_date, '%Y-%m-%d') AS label
FROM fact WHERE product_code = (SELECT product_code FROM busiest)
