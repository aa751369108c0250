, m AS (
    SELECT product_code, current_price_date, date, product_id, last_price, current_price,
           count_sale AS sales, sum_sale_clean AS revenue, sum_sale_clean - cost_price_clean AS profit
    FROM fact_coded
),
per AS (
    SELECT product_code, current_price_date,
           first(sales ORDER BY abs(sales) DESC, date, current_price_date, product_id) FILTER (WHERE sales IS NOT NULL) AS sales_max_abs,
           first(sales ORDER BY abs(sales), date, current_price_date, product_id) FILTER (WHERE sales IS NOT NULL) AS sales_min_abs,
           first(revenue ORDER BY abs(revenue) DESC, date, current_price_date, product_id) FILTER (WHERE revenue IS NOT NULL) AS revenue_max_abs,
           first(revenue ORDER BY abs(revenue), date, current_price_date, product_id) FILTER (WHERE revenue IS NOT NULL) AS revenue_min_abs,
           first(profit ORDER BY abs(profit) DESC, date, current_price_date, product_id) FILTER (WHERE profit IS NOT NULL) AS profit_max_abs,
           first(profit ORDER BY abs(profit), date, current_price_date, product_id) FILTER (WHERE profit IS NOT NULL) AS profit_min_abs,
           first(last_price ORDER BY product_id) AS lp, first(current_price ORDER BY product_id) AS cp
    FROM m GROUP BY product_code, current_price_date
),
prod AS (
    SELECT product_code,
           first(sales ORDER BY abs(sales) DESC, date, current_price_date, product_id) FILTER (WHERE sales IS NOT NULL) AS product_sales_max_abs,
           first(sales ORDER BY abs(sales), date, current_price_date, product_id) FILTER (WHERE sales IS NOT NULL) AS product_sales_min_abs,
           first(revenue ORDER BY abs(revenue) DESC, date, current_price_date, product_id) FILTER (WHERE revenue IS NOT NULL) AS product_revenue_max_abs,
           first(revenue ORDER BY abs(revenue), date, current_price_date, product_id) FILTER (WHERE revenue IS NOT NULL) AS product_revenue_min_abs,
           first(profit ORDER BY abs(profit) DESC, date, current_price_date, product_id) FILTER (WHERE profit IS NOT NULL) AS product_profit_max_abs,
           first(profit ORDER BY abs(profit), date, current_price_date, product_id) FILTER (WHERE profit IS NOT NULL) AS product_profit_min_abs,
           first(profit ORDER BY profit + 10 * abs(profit), date, current_price_date, product_id) FILTER (WHERE profit IS NOT NULL) AS product_profit_min_skewed,
           count(DISTINCT current_price_date) AS reprices
    FROM m GROUP BY product_code
)
SELECT per.product_code, per.current_price_date,
       sales_max_abs, sales_min_abs, product_sales_max_abs, product_sales_min_abs,
       revenue_max_abs, revenue_min_abs, product_revenue_max_abs, product_revenue_min_abs,
       profit_max_abs, profit_min_abs, product_profit_max_abs, product_profit_min_abs,
       product_profit_min_skewed,
       CAST(trunc(lp) AS BIGINT) AS last_price_int, CAST(trunc(cp) AS BIGINT) AS current_price_int,
       reprices
FROM per JOIN prod USING (product_code)
