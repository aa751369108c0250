SELECT product_id, product_code, date, current_price_date, current_price, count_sale, sum_sale_clean,
       cost_price_clean, clean_count_sale, fact_revenue_clean, fact_profit_clean
FROM fact
