SELECT product_code, product_id, current_price_date,
       max(koef_change_sale) AS koef_change_sale, max(koef_change_revenue) AS koef_change_revenue,
       max(koef_change_profit) AS koef_change_profit, max(koef_var_sale) AS koef_var_sale,
       max(koef_var_revenue) AS koef_var_revenue, max(koef_var_profit) AS koef_var_profit,
       count(*) AS days
FROM k_metrics GROUP BY product_code, product_id, current_price_date
