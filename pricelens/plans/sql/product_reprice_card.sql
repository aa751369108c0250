, per AS (
    SELECT current_price_date,
           arg_min_null(current_price, product_id) AS current_price,
           arg_min_null(last_price_date, product_id) AS last_price_date,
           arg_min_null(last_price, product_id) AS last_price,
           arg_min_null(delta_price, product_id) AS delta_price,
           arg_min_null(koef_change_sale, product_id) AS koef_change_sale,
           arg_min_null(koef_change_profit, product_id) AS koef_change_profit,
           arg_min_null(koef_change_revenue, product_id) AS koef_change_revenue,
           arg_min_null(name, product_id) AS name
    FROM fact WHERE product_code = (SELECT product_code FROM busiest)
    GROUP BY current_price_date
)
SELECT p.current_price_date, p.current_price, p.last_price_date, p.last_price, p.delta_price,
       p.koef_change_sale, p.koef_change_profit, p.koef_change_revenue,
       r.tt_string_conclusion_sales, r.tt_string_conclusion_profit, r.tt_string_conclusion_revenue,
       CASE WHEN r.norm_usage_sales THEN 'Нормальное' WHEN NOT r.norm_usage_sales THEN 'Не нормальное' END AS norm_sales,
       CASE WHEN r.norm_usage_profit THEN 'Нормальное' WHEN NOT r.norm_usage_profit THEN 'Не нормальное' END AS norm_profit,
       CASE WHEN r.norm_usage_revenue THEN 'Нормальное' WHEN NOT r.norm_usage_revenue THEN 'Не нормальное' END AS norm_revenue,
       CASE WHEN length(p.name) <= 39 THEN p.name ELSE substr(p.name, 1, 40) || '...' END AS title,
       'Код товара: ' || (SELECT product_code FROM busiest) AS code_label
FROM per p JOIN test_results r
  ON r.product_code = (SELECT product_code FROM busiest) AND r.current_price_date = p.current_price_date
