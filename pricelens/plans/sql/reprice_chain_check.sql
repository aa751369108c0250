, chain AS (
    SELECT product_id, current_price_date, last_price_date, last_price, delta_price, current_price,
           lag(current_price_date) OVER (PARTITION BY product_id ORDER BY current_price_date) AS exp_date,
           lag(current_price) OVER (PARTITION BY product_id ORDER BY current_price_date) AS exp_price
    FROM reprices
)
SELECT product_id, current_price_date, 'last_price_date' AS problem FROM chain
WHERE last_price_date IS DISTINCT FROM exp_date
UNION ALL
SELECT product_id, current_price_date, 'last_price' FROM chain
WHERE last_price IS DISTINCT FROM exp_price
UNION ALL
SELECT product_id, current_price_date, 'delta_price' FROM chain
WHERE (delta_price IS NULL) <> ((current_price - exp_price) IS NULL)
   OR abs(delta_price - (current_price - exp_price)) > 0.005
